-- The error of the artist's mean against a release's first week of readings, by release day.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
releases AS (
    SELECT DISTINCT * FROM new_tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
forecasts AS (
    SELECT row_id, released_at, coalesce(mean, (SELECT avg(popularity) FROM songs)) AS prediction
    FROM releases
    LEFT JOIN (SELECT artists, avg(popularity) AS mean FROM songs GROUP BY artists) USING (artists)
),
readings AS (
    SELECT DISTINCT * FROM popularity_readings WHERE popularity <> 0
)
SELECT
    released_at::DATE AS release_day,
    count(DISTINCT row_id) AS n_songs,
    count(*) AS n_pairs,
    avg(abs(prediction - popularity)) AS mae,
    avg(prediction - popularity) AS bias
FROM forecasts
JOIN readings USING (row_id)
WHERE read_at >= released_at AND read_at < released_at + INTERVAL 168 HOURS
GROUP BY release_day
