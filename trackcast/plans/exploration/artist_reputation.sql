-- The track record of each artist.
WITH songs AS (
    SELECT * FROM tracks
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
