-- Popularity, sound and leading genres of the four moods.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
moods AS (
    SELECT
        *,
        CASE
            WHEN valence > 0.5 THEN if(energy > 0.5, 'happy', 'chill')
            ELSE if(energy > 0.5, 'angry', 'sad')
        END AS mood
    FROM songs
    WHERE isfinite(valence) AND isfinite(energy)
),
leaders AS (
    SELECT mood, list(track_genre ORDER BY n DESC, track_genre)[:3] AS top_genres
    FROM (SELECT mood, track_genre, count(*) AS n FROM moods GROUP BY ALL)
    WHERE track_genre IS NOT NULL
    GROUP BY mood
)
SELECT
    mood,
    count(popularity) AS popularity_count,
    round_even(100 * avg(popularity), 0) / 100 AS popularity_mean,
    round_even(100 * quantile_cont(popularity, 0.5), 0) / 100 AS popularity_median,
    round_even(100 * avg(danceability) FILTER (isfinite(danceability)), 0) / 100
        AS danceability_mean,
    round_even(100 * avg(energy) FILTER (isfinite(energy)), 0) / 100
        AS energy_mean,
    round_even(100 * avg(loudness) FILTER (isfinite(loudness)), 0) / 100
        AS loudness_mean,
    round_even(100 * avg(acousticness) FILTER (isfinite(acousticness)), 0) / 100
        AS acousticness_mean,
    coalesce(any_value(top_genres), []) AS top_genres
FROM moods
LEFT JOIN leaders USING (mood)
GROUP BY mood
