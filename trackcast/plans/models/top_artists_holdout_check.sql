-- The twenty artists with the best training mean, beside their held-out songs.
WITH songs AS (
    SELECT
        *,
        if(('0x' || md5('split42:' || row_id)[:8])::BIGINT % 10000 < 7000, 'train', 'val') AS split
    FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
),
records AS (
    SELECT
        artists,
        count(*) AS n_train,
        sum(popularity)::DOUBLE / count(*) AS artists_mean,
        avg((popularity > 70)::INTEGER) AS artists_hit_rate
    FROM songs
    WHERE split = 'train'
    GROUP BY artists
),
checked AS (
    SELECT
        records.*,
        count(*) AS n_val,
        avg(popularity) AS val_mean,
        avg(abs(popularity - artists_mean)) AS val_mae
    FROM records
    JOIN songs USING (artists)
    WHERE split = 'val'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY artists_mean DESC, artists)::INTEGER AS artist_rank, *
FROM checked
QUALIFY artist_rank <= 20
