-- The mean sound of each genre.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND track_genre IS NOT NULL
)
SELECT
    track_genre,
    count(*) AS n_songs,
    avg(danceability) FILTER (isfinite(danceability)) AS danceability_mean,
    avg(energy) FILTER (isfinite(energy)) AS energy_mean,
    avg(loudness) FILTER (isfinite(loudness)) AS loudness_mean,
    avg(acousticness) FILTER (isfinite(acousticness)) AS acousticness_mean,
    avg(instrumentalness) FILTER (isfinite(instrumentalness)) AS instrumentalness_mean,
    avg(valence) FILTER (isfinite(valence)) AS valence_mean,
    avg(tempo) FILTER (isfinite(tempo)) AS tempo_mean
FROM songs
GROUP BY track_genre
