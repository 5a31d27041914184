-- Standard scores by the mean and population deviation of the training songs.
WITH songs AS (
    SELECT
        *,
        if(('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 < 7000, 'train', 'val') AS split
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
measurements AS (
    SELECT row_id, split, feature, if(isfinite(value), value::DOUBLE, NULL) AS value
    FROM songs UNPIVOT INCLUDE NULLS (value FOR feature IN (
        danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness,
        valence, tempo, duration_ms
    ))
),
moments AS (
    SELECT feature, avg(value) AS mean, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM measurements
    WHERE split = 'train'
    GROUP BY feature
),
scores AS (
    SELECT *, (value - mean) / scale AS score FROM measurements LEFT JOIN moments USING (feature)
)
SELECT
    row_id,
    split,
    max(score) FILTER (feature = 'danceability') AS danceability_z,
    max(score) FILTER (feature = 'energy') AS energy_z,
    max(score) FILTER (feature = 'loudness') AS loudness_z,
    max(score) FILTER (feature = 'speechiness') AS speechiness_z,
    max(score) FILTER (feature = 'acousticness') AS acousticness_z,
    max(score) FILTER (feature = 'instrumentalness') AS instrumentalness_z,
    max(score) FILTER (feature = 'liveness') AS liveness_z,
    max(score) FILTER (feature = 'valence') AS valence_z,
    max(score) FILTER (feature = 'tempo') AS tempo_z,
    max(score) FILTER (feature = 'duration_ms') AS duration_ms_z
FROM scores
GROUP BY row_id, split
