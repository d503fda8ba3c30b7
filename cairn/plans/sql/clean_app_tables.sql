-- The clean app tables: allowed columns, clean names, NOT NULL columns present, valid day-first times.
WITH
c_comments AS (
    SELECT id, comment AS comment_text, user_id, photo_id, CASE WHEN regexp_full_match(created_timestamp, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_timestamp, '%d-%m-%Y %H:%M') END AS created_at
    FROM comments
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND CASE WHEN regexp_full_match(created_timestamp, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_timestamp, '%d-%m-%Y %H:%M') END IS NOT NULL
),
c_follows AS (
    SELECT follower AS follower_id, followee AS followee_id, CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END AS created_at
    FROM follows
    WHERE follower IS NOT NULL AND CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END IS NOT NULL
),
c_likes AS (
    SELECT user_id, photo AS photo_id, CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END AS created_at
    FROM likes
    WHERE user_id IS NOT NULL AND CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END IS NOT NULL
),
c_photo_tags AS (
    SELECT photo AS photo_id, tag_id FROM photo_tags WHERE photo IS NOT NULL
),
c_photos AS (
    SELECT id, image_link AS image_url, user_id, CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_date, '%d-%m-%Y %H:%M') END AS created_date
    FROM photos
    WHERE id IS NOT NULL AND image_link IS NOT NULL AND user_id IS NOT NULL AND CASE WHEN regexp_full_match(created_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_date, '%d-%m-%Y %H:%M') END IS NOT NULL
),
c_tags AS (
    SELECT id, tag_text AS tag_name, CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END AS created_at
    FROM tags
    WHERE id IS NOT NULL AND tag_text IS NOT NULL AND CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END IS NOT NULL
),
c_users AS (
    SELECT id, name AS username, CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END AS created_at
    FROM users
    WHERE id IS NOT NULL AND name IS NOT NULL AND CASE WHEN regexp_full_match(created_time, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(created_time, '%d-%m-%Y %H:%M') END IS NOT NULL
)
