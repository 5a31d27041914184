-- Artist and genre means from the folds that a song is not in.
WITH songs AS (
    SELECT
        *,
        (('0x' || md5('fold42:' || row_id)[:8])::BIGINT % 3)::INTEGER AS fold,
        if(track_genre IS NULL, NULL, popularity) AS in_genre
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    row_id,
    fold,
    coalesce(avg(popularity) OVER artist, avg(popularity) OVER everyone) AS artists_mean,
    count(popularity) OVER artist AS artists_count,
    coalesce(avg(in_genre) OVER genre, avg(popularity) OVER everyone) AS track_genre_mean,
    count(in_genre) OVER genre AS track_genre_count
FROM songs
WINDOW
    everyone AS (
        ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ),
    artist AS (
        PARTITION BY artists ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ),
    genre AS (
        PARTITION BY track_genre ORDER BY fold
        RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    )
