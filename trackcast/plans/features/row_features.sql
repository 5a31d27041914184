-- The features that need only a song's own row.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
cleaned AS (
    SELECT * REPLACE (
        if(isfinite(danceability), danceability, NULL) AS danceability,
        if(isfinite(energy), energy, NULL) AS energy,
        if(isfinite(loudness), loudness, NULL) AS loudness,
        if(isfinite(speechiness), speechiness, NULL) AS speechiness,
        if(isfinite(acousticness), acousticness, NULL) AS acousticness,
        if(isfinite(instrumentalness), instrumentalness, NULL) AS instrumentalness,
        if(isfinite(valence), valence, NULL) AS valence
    )
    FROM songs
)
SELECT
    row_id,
    explicit::INTEGER AS explicit_flag,
    (strlen(artists) - strlen(replace(artists, ',', '')) + 1)::INTEGER AS num_artists,
    pow(10, loudness / 20) AS loudness_linear,
    danceability * energy AS dance_energy_interaction,
    energy * loudness_linear AS energy_loudness_sync,
    energy * loudness AS energy_x_loudness,
    instrumentalness * acousticness AS instrumental_acoustic,
    speechiness / nullif(danceability + 1e-6, 0) AS speech_dance_ratio,
    if(duration_ms BETWEEN 180000 AND 240000, 1, 0) AS is_optimal_duration,
    if(valence > 0.5 AND energy > 0.5, 1, 0) AS mood_happy,
    if(valence <= 0.5 AND energy <= 0.5, 1, 0) AS mood_sad,
    if(valence <= 0.5 AND energy > 0.5, 1, 0) AS mood_angry,
    if(valence > 0.5 AND energy <= 0.5, 1, 0) AS mood_chill
FROM cleaned
