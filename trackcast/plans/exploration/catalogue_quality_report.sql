-- Missing and out-of-range values per column.
WITH cells AS (
    SELECT column_name, text, if(is_text, NULL, try_cast(text AS DOUBLE)) AS number
    FROM (
        SELECT *, column_name IN ('artists', 'album_name', 'track_name', 'track_genre') AS is_text
        FROM (SELECT COLUMNS(* EXCLUDE row_id)::VARCHAR FROM tracks)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    )
)
SELECT
    column_name,
    count(*) AS n_rows,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (NOT isfinite(number)) AS n_non_finite,
    count(*) FILTER (replace(text, ' ', '') = '') AS n_blank,
    count(*) FILTER (
        isfinite(number) AND CASE
            WHEN column_name = 'popularity' THEN number NOT BETWEEN 0 AND 100
            WHEN column_name IN (
                'danceability', 'energy', 'speechiness', 'acousticness', 'instrumentalness',
                'liveness', 'valence'
            ) THEN number NOT BETWEEN 0 AND 1
        END
    ) AS n_out_of_range
FROM cells
GROUP BY column_name
