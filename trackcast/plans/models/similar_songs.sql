-- The ten nearest rated songs of each release, by exhaustive comparison. For small tables only.
WITH songs AS (
    SELECT * FROM tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
releases AS (
    SELECT DISTINCT * FROM new_tracks
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
),
measurable AS (
    SELECT
        *,
        [danceability, energy, loudness, acousticness, instrumentalness, valence, tempo] AS sound
    FROM songs
    WHERE len(list_filter(sound, lambda x: isfinite(x))) = 7
),
measurable_releases AS (
    SELECT
        *,
        [danceability, energy, loudness, acousticness, instrumentalness, valence, tempo] AS sound
    FROM releases
    WHERE len(list_filter(sound, lambda x: isfinite(x))) = 7
),
scales AS (
    SELECT list(mean ORDER BY axis) AS means, list(scale ORDER BY axis) AS scales
    FROM (
        SELECT axis, avg(x) AS mean, if(min(x) < max(x), stddev_pop(x), 1) AS scale
        FROM (SELECT unnest(sound) AS x, unnest(range(7)) AS axis FROM measurable)
        GROUP BY axis
    )
),
donors AS (
    SELECT
        row_id,
        popularity,
        list_transform(sound, lambda x, i: (x - means[i]) / scales[i])::DOUBLE[7] AS point
    FROM measurable, scales
    WHERE popularity <> 0
),
asking AS (
    SELECT
        row_id,
        list_transform(sound, lambda x, i: (x - means[i]) / scales[i])::DOUBLE[7] AS point
    FROM measurable_releases, scales
)
SELECT
    row_id,
    unnest(range(1, len(nearest) + 1))::INTEGER AS neighbour_rank,
    unnest(nearest).donor_id AS donor_id,
    unnest(nearest).distance AS distance,
    unnest(nearest).popularity AS donor_popularity
FROM (
    SELECT
        asking.row_id,
        min({
            distance: array_distance(asking.point, donors.point),
            donor_id: donors.row_id,
            popularity: popularity
        }, 10) AS nearest
    FROM asking, donors
    GROUP BY asking.row_id
)
