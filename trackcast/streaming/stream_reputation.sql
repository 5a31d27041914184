-- The track record of each artist and genre once all songs have arrived.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
)
SELECT
    key_type,
    key_value,
    count(*) AS n_songs,
    avg(popularity) AS mean_popularity,
    coalesce(stddev_samp(popularity), 0) AS std_popularity,
    avg((popularity > 70)::INTEGER) AS hit_rate
FROM songs UNPIVOT (key_value FOR key_type IN (artists, track_genre))
GROUP BY key_type, key_value
