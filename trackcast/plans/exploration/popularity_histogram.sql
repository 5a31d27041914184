-- Songs in twenty equal bins of popularity.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    bin::INTEGER AS bin,
    (5 * bin)::INTEGER AS lower_edge,
    (5 * bin + 5)::INTEGER AS upper_edge,
    count(row_id) AS n_songs,
    count(row_id) / nullif(sum(count(row_id)) OVER (), 0) AS song_share
FROM range(20) AS bins(bin)
LEFT JOIN songs ON popularity BETWEEN 0 AND 100 AND bin = least(popularity // 5, 19)
GROUP BY bin
