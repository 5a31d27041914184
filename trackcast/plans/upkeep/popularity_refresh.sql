-- Each song's latest measured popularity.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS n_readings
    FROM (SELECT DISTINCT * FROM popularity_readings WHERE popularity <> 0)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY read_at DESC, reading_id DESC) = 1
)
SELECT
    row_id,
    tracks.popularity AS old_popularity,
    coalesce(latest.popularity, tracks.popularity) AS popularity,
    reading_id,
    coalesce(n_readings, 0) AS n_readings
FROM tracks
LEFT JOIN latest USING (row_id)
