-- Errors of the overall, genre and artist means of the training songs.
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
        coalesce(avg(known) OVER (PARTITION BY artists), overall_mean) AS artist_mean,
        coalesce(
            avg(known) FILTER (track_genre IS NOT NULL) OVER (PARTITION BY track_genre),
            overall_mean
        ) AS genre_mean
    FROM songs
    QUALIFY overall_mean IS NOT NULL
)
SELECT
    predictor,
    split,
    count(*) AS n_songs,
    avg(abs(prediction - popularity)) AS mae,
    CASE
        WHEN min(popularity) < max(popularity)
            THEN 1 - avg((prediction - popularity) ** 2) / var_pop(popularity)
        ELSE (max(abs(prediction - popularity)) = 0)::DOUBLE
    END AS r2
FROM predicted UNPIVOT (prediction FOR predictor IN (overall_mean, genre_mean, artist_mean))
GROUP BY predictor, split
