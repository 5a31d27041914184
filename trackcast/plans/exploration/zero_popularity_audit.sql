-- The sound of songs with zero, unknown and measured popularity.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    CASE
        WHEN popularity IS NULL THEN 'unknown' WHEN popularity = 0 THEN 'zero' ELSE 'rated'
    END AS cohort,
    count(*) AS n_songs,
    count(*) / (SELECT count(*) FROM songs) AS song_share,
    avg(danceability) FILTER (isfinite(danceability)) AS danceability_mean,
    avg(energy) FILTER (isfinite(energy)) AS energy_mean,
    avg(loudness) FILTER (isfinite(loudness)) AS loudness_mean,
    avg(speechiness) FILTER (isfinite(speechiness)) AS speechiness_mean,
    avg(acousticness) FILTER (isfinite(acousticness)) AS acousticness_mean,
    avg(instrumentalness) FILTER (isfinite(instrumentalness)) AS instrumentalness_mean,
    avg(liveness) FILTER (isfinite(liveness)) AS liveness_mean,
    avg(valence) FILTER (isfinite(valence)) AS valence_mean,
    avg(tempo) FILTER (isfinite(tempo)) AS tempo_mean,
    avg(duration_ms) FILTER (isfinite(duration_ms)) AS duration_ms_mean
FROM songs
GROUP BY cohort
