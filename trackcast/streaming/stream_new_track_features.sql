-- The catalogue's view of each release's artist and genre.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
releases AS (
    SELECT DISTINCT * FROM new_tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
cleaned AS (
    SELECT * REPLACE (
        if(isfinite(loudness), loudness, NULL) AS loudness,
        if(isfinite(energy), energy, NULL) AS energy,
        if(isfinite(tempo), tempo, NULL) AS tempo,
        if(isfinite(danceability), danceability, NULL) AS danceability
    )
    FROM releases
),
artist AS (
    SELECT
        artists,
        avg(popularity) AS mean,
        count(popularity) AS n,
        stddev_samp(popularity) AS std,
        avg((popularity > 70)::INTEGER) AS hit_rate
    FROM songs
    GROUP BY artists
),
genre AS (
    SELECT
        track_genre,
        avg(popularity) AS mean,
        count(popularity) AS n,
        stddev_samp(popularity) AS std,
        avg((popularity > 70)::INTEGER) AS hit_rate,
        avg(loudness) FILTER (isfinite(loudness)) AS loudness,
        avg(energy) FILTER (isfinite(energy)) AS energy,
        avg(tempo) FILTER (isfinite(tempo)) AS tempo,
        avg(danceability) FILTER (isfinite(danceability)) AS danceability
    FROM songs
    GROUP BY track_genre
)
SELECT
    row_id,
    coalesce(artist.mean, (SELECT avg(popularity) FROM songs)) AS artists_mean,
    coalesce(artist.n, 0) AS artists_count,
    coalesce(artist.std, 0) AS artists_std,
    coalesce(artist.hit_rate, 0) AS artists_hit_rate,
    coalesce(genre.mean, (SELECT avg(popularity) FROM songs)) AS track_genre_mean,
    coalesce(genre.n, 0) AS track_genre_count,
    coalesce(genre.std, 0) AS track_genre_std,
    coalesce(genre.hit_rate, 0) AS track_genre_hit_rate,
    cleaned.loudness - genre.loudness AS loudness_genre_rel,
    cleaned.energy - genre.energy AS energy_genre_rel,
    cleaned.tempo - genre.tempo AS tempo_genre_rel,
    cleaned.danceability - genre.danceability AS danceability_genre_rel
FROM cleaned
LEFT JOIN artist USING (artists)
LEFT JOIN genre USING (track_genre)
