-- Labels with zeros filled by the training mean, and each genre's mean training label.
WITH songs AS (
    SELECT
        *,
        ('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 AS bucket,
        CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 8500 THEN 'val' ELSE 'test' END AS split,
        nullif(popularity, 0) AS measured
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
filled AS (
    SELECT
        *,
        avg(measured) FILTER (split = 'train') OVER () AS train_mean,
        coalesce(measured, if(split = 'test', NULL, train_mean)) AS label
    FROM songs
)
SELECT
    row_id,
    split,
    label,
    measured IS NULL AND label IS NOT NULL AS imputed,
    coalesce(
        avg(label) FILTER (split = 'train' AND track_genre IS NOT NULL)
            OVER (PARTITION BY track_genre),
        train_mean
    ) AS genre_encoded
FROM filled
