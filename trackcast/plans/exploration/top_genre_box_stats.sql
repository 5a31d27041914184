-- Box-plot figures of popularity for the five most popular genres.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND track_genre IS NOT NULL AND popularity IS NOT NULL
),
best AS (
    SELECT track_genre FROM songs
    GROUP BY track_genre
    ORDER BY sum(popularity)::DOUBLE / count(*) DESC, track_genre
    LIMIT 5
),
boxes AS (
    SELECT
        *,
        quantile_cont(popularity, 0.25) OVER box AS q1,
        quantile_cont(popularity, 0.5) OVER box AS q2,
        quantile_cont(popularity, 0.75) OVER box AS q3,
        popularity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM songs SEMI JOIN best USING (track_genre)
    WINDOW box AS (PARTITION BY track_genre)
)
SELECT
    track_genre,
    count(*) AS n_values,
    q1,
    q2,
    q3,
    (min(popularity) FILTER (inside))::DOUBLE AS whisker_low,
    (max(popularity) FILTER (inside))::DOUBLE AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM boxes
GROUP BY ALL
