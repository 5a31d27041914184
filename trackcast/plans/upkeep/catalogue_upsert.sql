-- The catalogue after each row's newest complete change.
WITH winners AS (
    SELECT * EXCLUDE (changed_at, sent_at)
    FROM track_changes
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT * FROM tracks ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT * FROM winners
)
SELECT * REPLACE (
    if(isfinite(danceability), danceability, NULL) AS danceability,
    if(isfinite(energy), energy, NULL) AS energy,
    if(isfinite(loudness), loudness, NULL) AS loudness,
    if(isfinite(speechiness), speechiness, NULL) AS speechiness,
    if(isfinite(acousticness), acousticness, NULL) AS acousticness,
    if(isfinite(instrumentalness), instrumentalness, NULL) AS instrumentalness,
    if(isfinite(liveness), liveness, NULL) AS liveness,
    if(isfinite(valence), valence, NULL) AS valence,
    if(isfinite(tempo), tempo, NULL) AS tempo
)
FROM merged
