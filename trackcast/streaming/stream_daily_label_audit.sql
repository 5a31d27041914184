-- Null and zero readings per day once all readings have arrived.
SELECT
    read_at::DATE AS read_day,
    count(*) AS n_readings,
    count(*) FILTER (popularity IS NULL) AS n_null,
    count(*) FILTER (popularity = 0) AS n_zero,
    avg((popularity = 0)::INTEGER) AS zero_share,
    avg(nullif(popularity, 0)) AS mean_rated
FROM (SELECT DISTINCT * FROM popularity_readings)
GROUP BY read_day
