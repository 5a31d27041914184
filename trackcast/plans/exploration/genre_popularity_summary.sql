-- Size and popularity of each genre.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND track_genre IS NOT NULL
)
SELECT
    track_genre,
    count(*) AS n_songs,
    count(DISTINCT artists) AS n_artists,
    avg(popularity) AS mean_popularity,
    quantile_cont(popularity, 0.5) AS median_popularity,
    avg((popularity < 25)::INTEGER) AS share_below_25
FROM songs
GROUP BY track_genre
