-- Box-plot figures of loudness and danceability for the top tenth and the rest.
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
    SELECT cohort, feature, if(isfinite(value), value::DOUBLE, NULL) AS value
    FROM cohorts UNPIVOT INCLUDE NULLS (value FOR feature IN (
        loudness, danceability
    ))
),
boxes AS (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER box AS q1,
        quantile_cont(value, 0.5) OVER box AS q2,
        quantile_cont(value, 0.75) OVER box AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM measurements
    WHERE value IS NOT NULL
    WINDOW box AS (PARTITION BY cohort, feature)
)
SELECT
    cohort,
    feature,
    count(*) AS n_values,
    q1,
    q2,
    q3,
    (min(value) FILTER (inside))::DOUBLE AS whisker_low,
    (max(value) FILTER (inside))::DOUBLE AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxes
GROUP BY ALL
