-- The fifteen artists with the most songs, ranked by size and by popularity.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
largest AS (
    SELECT
        artists,
        count(*) AS n_songs,
        sum(popularity)::DOUBLE / count(popularity) AS mean_popularity
    FROM songs
    GROUP BY artists
    HAVING n_songs >= 30
    ORDER BY n_songs DESC, artists
    LIMIT 15
)
SELECT
    *,
    row_number() OVER (ORDER BY n_songs DESC, artists)::INTEGER AS size_rank,
    row_number() OVER (
        ORDER BY mean_popularity DESC NULLS LAST, artists
    )::INTEGER AS popularity_rank,
    popularity_rank <= 3 AS is_top_three
FROM largest
