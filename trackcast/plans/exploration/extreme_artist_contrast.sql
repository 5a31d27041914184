-- The sound of the fifteen most and fifteen least popular artists.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
),
measurements AS (
    SELECT artists, popularity, feature, if(isfinite(value), value::DOUBLE, NULL) AS value
    FROM songs UNPIVOT INCLUDE NULLS (value FOR feature IN (
        loudness, danceability, energy, instrumentalness
    ))
),
ranked AS (
    SELECT
        feature,
        avg(value) AS artist_mean,
        sum(popularity)::DOUBLE / count(*) AS standing,
        row_number() OVER (PARTITION BY feature ORDER BY standing DESC, artists) AS from_top,
        row_number() OVER (PARTITION BY feature ORDER BY standing, artists) AS from_bottom
    FROM measurements
    GROUP BY feature, artists
)
SELECT
    feature,
    avg(artist_mean) FILTER (from_top <= 15) AS top_mean,
    avg(artist_mean) FILTER (from_bottom <= 15) AS bottom_mean,
    100 * (top_mean - bottom_mean) / nullif(abs(bottom_mean), 0) AS diff_pct
FROM ranked
GROUP BY feature
