-- The songs that have all three names, with null for non-finite numbers.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT * REPLACE (
    if(isfinite(danceability), danceability, NULL) AS danceability,
    if(isfinite(energy), energy, NULL) AS energy,
    if(isfinite(loudness), loudness, NULL) AS loudness,
    if(isfinite(speechiness), speechiness, NULL) AS speechiness,
    if(isfinite(acousticness), acousticness, NULL) AS acousticness,
    if(isfinite(instrumentalness), instrumentalness, NULL) AS instrumentalness,
    if(isfinite(liveness), liveness, NULL) AS liveness,
    if(isfinite(valence), valence, NULL) AS valence,
    if(isfinite(tempo), tempo, NULL) AS tempo
)
FROM songs
