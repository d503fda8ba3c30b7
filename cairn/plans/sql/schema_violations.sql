-- over clean app tables
SELECT 'comments', 'id', CAST(id AS VARCHAR), 'null' FROM comments WHERE id IS NULL
UNION ALL
SELECT 'comments', 'user_id', CAST(user_id AS VARCHAR), 'null' FROM comments WHERE user_id IS NULL
UNION ALL
SELECT 'comments' AS table_name, 'created_at' AS column_name, CAST(created_timestamp AS VARCHAR) AS raw_value,
       CASE WHEN created_timestamp IS NULL THEN 'null' ELSE 'invalid_time' END AS reason
FROM comments WHERE created_timestamp IS NULL OR (CASE WHEN regexp_full_match(created_timestamp, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_timestamp, '%d-%m-%Y %H:%M') END) IS NULL
UNION ALL
SELECT 'follows', 'follower_id', CAST(follower AS VARCHAR), 'null' FROM follows WHERE follower IS NULL
UNION ALL
SELECT 'follows' AS table_name, 'created_at' AS column_name, CAST(created_time AS VARCHAR) AS raw_value,
       CASE WHEN created_time IS NULL THEN 'null' ELSE 'invalid_time' END AS reason
FROM follows WHERE created_time IS NULL OR (CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END) IS NULL
UNION ALL
SELECT 'likes', 'user_id', CAST(user_id AS VARCHAR), 'null' FROM likes WHERE user_id IS NULL
UNION ALL
SELECT 'likes' AS table_name, 'created_at' AS column_name, CAST(created_time AS VARCHAR) AS raw_value,
       CASE WHEN created_time IS NULL THEN 'null' ELSE 'invalid_time' END AS reason
FROM likes WHERE created_time IS NULL OR (CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END) IS NULL
UNION ALL
SELECT 'photo_tags', 'photo_id', CAST(photo AS VARCHAR), 'null' FROM photo_tags WHERE photo IS NULL
UNION ALL
SELECT 'photos', 'id', CAST(id AS VARCHAR), 'null' FROM photos WHERE id IS NULL
UNION ALL
SELECT 'photos', 'image_url', CAST(image_link AS VARCHAR), 'null' FROM photos WHERE image_link IS NULL
UNION ALL
SELECT 'photos', 'user_id', CAST(user_id AS VARCHAR), 'null' FROM photos WHERE user_id IS NULL
UNION ALL
SELECT 'photos' AS table_name, 'created_date' AS column_name, CAST(created_date AS VARCHAR) AS raw_value,
       CASE WHEN created_date IS NULL THEN 'null' ELSE 'invalid_time' END AS reason
FROM photos WHERE created_date IS NULL OR (CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_date, '%d-%m-%Y %H:%M') END) IS NULL
UNION ALL
SELECT 'tags', 'id', CAST(id AS VARCHAR), 'null' FROM tags WHERE id IS NULL
UNION ALL
SELECT 'tags', 'tag_name', CAST(tag_text AS VARCHAR), 'null' FROM tags WHERE tag_text IS NULL
UNION ALL
SELECT 'tags' AS table_name, 'created_at' AS column_name, CAST(created_time AS VARCHAR) AS raw_value,
       CASE WHEN created_time IS NULL THEN 'null' ELSE 'invalid_time' END AS reason
FROM tags WHERE created_time IS NULL OR (CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END) IS NULL
UNION ALL
SELECT 'users', 'id', CAST(id AS VARCHAR), 'null' FROM users WHERE id IS NULL
UNION ALL
SELECT 'users', 'username', CAST(name AS VARCHAR), 'null' FROM users WHERE name IS NULL
UNION ALL
SELECT 'users' AS table_name, 'created_at' AS column_name, CAST(created_time AS VARCHAR) AS raw_value,
       CASE WHEN created_time IS NULL THEN 'null' ELSE 'invalid_time' END AS reason
FROM users WHERE created_time IS NULL OR (CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END) IS NULL
