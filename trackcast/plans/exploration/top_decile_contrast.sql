-- The mean of each measurement in the most popular tenth and in the rest.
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
measurements AS (
    SELECT cut, cohort, feature, if(isfinite(value), value::DOUBLE, NULL) AS value
    FROM cohorts UNPIVOT INCLUDE NULLS (value FOR feature IN (
        danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness,
        valence, tempo, duration_ms
    ))
)
SELECT
    feature,
    max(cut) AS popularity_cut,
    count(*) FILTER (cohort = 'top') AS n_top,
    count(*) FILTER (cohort = 'rest') AS n_rest,
    avg(value) FILTER (cohort = 'top') AS top_mean,
    avg(value) FILTER (cohort = 'rest') AS rest_mean,
    100 * (top_mean - rest_mean) / nullif(abs(rest_mean), 0) AS diff_pct
FROM measurements
GROUP BY feature
