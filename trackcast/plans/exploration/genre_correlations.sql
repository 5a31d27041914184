-- Pearson's r between popularity and each measurement, within each genre.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND track_genre IS NOT NULL
),
measurements AS (
    SELECT track_genre, popularity, feature, if(isfinite(value), value::DOUBLE, NULL) AS value
    FROM songs UNPIVOT INCLUDE NULLS (value FOR feature IN (
        danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness,
        valence, tempo, duration_ms
    ))
)
SELECT
    track_genre,
    feature,
    count(value + popularity) AS n_pairs,
    CASE
        WHEN count(DISTINCT value) FILTER (popularity IS NOT NULL) > 1
            AND count(DISTINCT popularity) FILTER (value IS NOT NULL) > 1
            THEN corr(value, popularity)
    END AS r
FROM measurements
GROUP BY track_genre, feature
