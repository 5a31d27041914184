-- The ten most and ten least popular genres.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
        AND popularity IS NOT NULL
),
genres AS (
    SELECT
        track_genre,
        count(*) AS n_songs,
        sum(popularity)::DOUBLE / count(*) AS mean_popularity,
        avg(loudness) FILTER (isfinite(loudness)) AS mean_loudness,
        avg(energy) FILTER (isfinite(energy)) AS mean_energy,
        mean_popularity - (SELECT avg(popularity) FROM songs) AS gap_to_overall
    FROM songs
    WHERE track_genre IS NOT NULL
    GROUP BY track_genre
)
SELECT
    side,
    row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'top', -1, 1) * mean_popularity, track_genre
    )::INTEGER AS genre_rank,
    * EXCLUDE side
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM genres)
QUALIFY genre_rank <= 10
