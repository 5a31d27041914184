-- The rows that the whole change feed touches, as their newest complete change leaves them.
WITH winners AS (
    SELECT * EXCLUDE (changed_at, sent_at)
    FROM track_changes
    WHERE artists IS NOT NULL AND album_name IS NOT NULL AND track_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT
    row_id,
    change_id,
    artists,
    track_name,
    track_genre,
    popularity,
    row_id NOT IN (SELECT row_id FROM tracks) AS is_new
FROM winners
