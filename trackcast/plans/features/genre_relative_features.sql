-- Each song's measurements less the means of its genre.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
cleaned AS (
    SELECT * REPLACE (
        if(isfinite(loudness), loudness, NULL) AS loudness,
        if(isfinite(energy), energy, NULL) AS energy,
        if(isfinite(tempo), tempo, NULL) AS tempo,
        if(isfinite(danceability), danceability, NULL) AS danceability
    )
    FROM songs
)
SELECT
    row_id,
    loudness - avg(loudness) FILTER (track_genre IS NOT NULL) OVER genre
        AS loudness_genre_rel,
    energy - avg(energy) FILTER (track_genre IS NOT NULL) OVER genre
        AS energy_genre_rel,
    tempo - avg(tempo) FILTER (track_genre IS NOT NULL) OVER genre
        AS tempo_genre_rel,
    danceability - avg(danceability) FILTER (track_genre IS NOT NULL) OVER genre
        AS danceability_genre_rel
FROM cleaned
WINDOW genre AS (PARTITION BY track_genre)
