-- Each song's genre as its place among the sorted genres.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    row_id,
    track_genre,
    CASE
        WHEN track_genre IS NOT NULL THEN dense_rank() OVER (ORDER BY track_genre NULLS LAST) - 1
    END::INTEGER AS genre_encoded
FROM songs
