-- Each song's split in every study, and its fold.
WITH songs AS (
    SELECT
        *,
        ('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 AS bucket
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    row_id,
    if(bucket < 7000, 'train', 'val') AS market_split,
    if(bucket < 8000, 'train', 'val') AS baseline_split,
    CASE WHEN bucket < 7000 THEN 'train' WHEN bucket < 8500 THEN 'val' ELSE 'test' END
        AS audio_split,
    (('0x' || md5('fold42:' || row_id)[:8])::BIGINT % 3)::INTEGER AS fold
FROM songs
