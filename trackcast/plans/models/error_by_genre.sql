-- Held-out error of the artist's training mean, by genre.
WITH songs AS (
    SELECT
        *,
        if(('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 < 7000, 'train', 'val') AS split,
        if(split = 'train', popularity, NULL) AS known
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
),
predicted AS (
    SELECT
        *,
        avg(known) OVER () AS overall_mean,
        coalesce(avg(known) OVER (PARTITION BY artists), overall_mean) AS artist_mean
    FROM songs
    QUALIFY overall_mean IS NOT NULL
)
SELECT
    track_genre,
    count(*) AS n_val,
    avg(abs(artist_mean - popularity)) AS mae,
    avg(artist_mean - popularity) AS bias,
    CASE
        WHEN min(popularity) < max(popularity)
            THEN 1 - avg((artist_mean - popularity) ** 2) / var_pop(popularity)
        ELSE (max(abs(artist_mean - popularity)) = 0)::DOUBLE
    END AS r2
FROM predicted
WHERE split = 'val' AND track_genre IS NOT NULL
GROUP BY track_genre
