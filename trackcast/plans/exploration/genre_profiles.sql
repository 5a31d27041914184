-- How far each genre lies from the whole catalogue in each measurement.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
measurements AS (
    SELECT track_genre, feature, if(isfinite(value), value::DOUBLE, NULL) AS value
    FROM songs UNPIVOT INCLUDE NULLS (value FOR feature IN (
        danceability, energy, loudness, acousticness, instrumentalness, valence, tempo
    ))
),
overall AS (
    SELECT feature, avg(value) AS overall_mean FROM measurements GROUP BY feature
),
genres AS (
    SELECT track_genre, feature, avg(value) AS genre_mean
    FROM measurements
    WHERE track_genre IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT
    track_genre,
    feature,
    genre_mean,
    overall_mean,
    100 * (genre_mean - overall_mean) / nullif(abs(overall_mean), 0) AS deviation_pct,
    row_number() OVER (
        PARTITION BY track_genre ORDER BY deviation_pct DESC NULLS LAST, feature
    )::INTEGER AS feature_rank
FROM genres
JOIN overall USING (feature)
