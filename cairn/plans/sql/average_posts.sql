-- over clean app tables
, counts AS (
    SELECT (SELECT COUNT(*) FROM c_photos) AS total_photos,
           (SELECT COUNT(DISTINCT id) FROM c_photos) AS distinct_photos,
           (SELECT COUNT(DISTINCT id) FROM c_users) AS total_users
)
SELECT total_photos, total_users,
       CASE WHEN total_users > 0
            THEN CAST(CAST((200 * distinct_photos + total_users) // (2 * total_users) AS DECIMAL(18,0))
                      * CAST(0.01 AS DECIMAL(18,2)) AS DECIMAL(18,2)) END AS average_photos_per_user
FROM counts
