-- The training records of each song's artist and genre.
WITH songs AS (
    SELECT
        *,
        if(('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 < 7000, 'train', 'val') AS split,
        if(split = 'train', popularity, NULL) AS known,
        if(track_genre IS NULL, NULL, known) AS known_in_genre
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    row_id,
    split,
    coalesce(avg(known) OVER artist, avg(known) OVER ()) AS artists_mean,
    count(known) OVER artist AS artists_count,
    coalesce(stddev_samp(known) OVER artist, 0) AS artists_std,
    coalesce(avg((known > 70)::INTEGER) OVER artist, 0) AS artists_hit_rate,
    coalesce(avg(known_in_genre) OVER genre, avg(known) OVER ()) AS track_genre_mean,
    count(known_in_genre) OVER genre AS track_genre_count,
    coalesce(stddev_samp(known_in_genre) OVER genre, 0) AS track_genre_std,
    coalesce(avg((known_in_genre > 70)::INTEGER) OVER genre, 0) AS track_genre_hit_rate
FROM songs
WINDOW artist AS (PARTITION BY artists), genre AS (PARTITION BY track_genre)
