-- Songs and their loudness by length and popularity.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND duration_ms IS NOT NULL AND popularity IS NOT NULL
)
SELECT
    least(greatest(floor(duration_ms / 60000), 0), 10)::INTEGER AS minute_bin,
    least(greatest(floor(popularity / 10), 0), 9)::INTEGER AS popularity_bin,
    count(*) AS n_songs,
    avg(loudness) FILTER (isfinite(loudness)) AS mean_loudness
FROM songs
GROUP BY ALL
