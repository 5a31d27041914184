-- Popularity and the share of top songs by length.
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
)
SELECT
    ['under_2', '2_to_3', '3_to_4', '4_to_5', '5_to_6', '6_plus'][
        least(greatest(duration_ms // 60000, 1), 6)
    ] AS band,
    count(*) AS n_songs,
    avg(popularity) AS mean_popularity,
    avg(popularity) - (SELECT avg(popularity) FROM songs) AS gap_to_overall,
    count(*) FILTER (cohort = 'top')
        / (SELECT count(*) FROM cohorts WHERE cohort = 'top') AS share_of_top
FROM cohorts
WHERE duration_ms IS NOT NULL
GROUP BY band
