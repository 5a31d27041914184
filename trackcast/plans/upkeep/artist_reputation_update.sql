-- The track record of each artist, computed afresh from the changed catalogue.
WITH winners AS (
    SELECT * EXCLUDE (changed_at, sent_at)
    FROM track_changes
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM tracks ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT * FROM winners
),
songs AS (
    SELECT * FROM merged
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
)
SELECT
    artists,
    count(*) AS artists_count,
    avg(popularity) AS artists_mean,
    coalesce(stddev_samp(popularity), 0) AS artists_std,
    avg((popularity > 70)::INTEGER) AS artists_hit_rate
FROM songs
GROUP BY artists
