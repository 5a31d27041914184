-- The nine baseline features of every complete song.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND track_genre IS NOT NULL AND popularity IS NOT NULL AND explicit IS NOT NULL
)
SELECT
    row_id,
    if(('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 < 8000, 'train', 'val') AS split,
    popularity,
    danceability, energy, loudness, acousticness, instrumentalness, valence, tempo,
    duration_ms::DOUBLE AS duration_ms,
    (dense_rank() OVER (ORDER BY track_genre) - 1)::DOUBLE AS genre_encoded
FROM songs
WHERE isfinite(
    danceability + energy + loudness + speechiness + acousticness + instrumentalness + liveness
    + valence + tempo + duration_ms
)
