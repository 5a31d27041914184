-- The size of the catalogue and the outline of its popularity.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
)
SELECT
    (SELECT count(*) FROM tracks) AS n_raw,
    count(*) AS n_songs,
    count(DISTINCT track_genre) AS n_genres,
    count(DISTINCT artists) AS n_artists,
    avg(popularity) AS mean_popularity,
    quantile_cont(popularity, 0.5) AS median_popularity,
    quantile_cont(popularity, 0.9) AS top_decile_cut,
    count(*) FILTER (popularity = 0) AS n_zero,
    avg((popularity = 0)::INTEGER) AS zero_share,
    avg((popularity < 25)::INTEGER) AS share_below_25
FROM songs
