-- How many top songs, and how many others, meet each rule.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
),
cohorts AS (
    SELECT
        *,
        quantile_cont(popularity, 0.9) OVER () AS cut,
        if(popularity >= cut, 'top', 'rest') AS cohort
    FROM songs
),
outcomes AS (
    SELECT cohort, rule_name, met, popularity
    FROM (
        SELECT
            *,
            true AS "any",
            isfinite(instrumentalness) AND instrumentalness < 0.1 AS vocals,
            vocals AND isfinite(loudness) AND loudness > -6
                AND isfinite(danceability) AND danceability > 0.6 AS formula
        FROM cohorts
    ) UNPIVOT INCLUDE NULLS (met FOR rule_name IN ("any", vocals, formula))
),
cases AS (
    SELECT cohort, unnest(['any', 'vocals', 'formula']) AS rule_name
    FROM (VALUES ('top'), ('rest')) AS both_cohorts(cohort)
)
SELECT
    cohort,
    rule_name,
    count(*) FILTER (met) AS n_songs,
    n_songs / nullif(count(popularity), 0) AS cohort_share,
    avg(popularity) FILTER (met) AS mean_popularity
FROM cases
LEFT JOIN outcomes USING (cohort, rule_name)
GROUP BY cohort, rule_name
