-- Held-out error of the artist's training mean, by how many songs that mean rests on.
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
        count(known) OVER (PARTITION BY artists) AS n_seen
    FROM songs
    QUALIFY overall_mean IS NOT NULL
)
SELECT
    CASE
        WHEN n_seen >= 30 THEN '30_plus'
        WHEN n_seen >= 10 THEN '10_to_29'
        WHEN n_seen >= 2 THEN '2_to_9'
        ELSE n_seen::VARCHAR
    END AS history,
    count(*) AS n_val,
    count(DISTINCT artists) AS n_artists,
    count(*) / (SELECT count(*) FROM songs WHERE split = 'val') AS val_share,
    avg(abs(artist_mean - popularity)) AS mae
FROM predicted
WHERE split = 'val'
GROUP BY history
