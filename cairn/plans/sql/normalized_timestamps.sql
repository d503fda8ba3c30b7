-- over clean app tables
SELECT 'comments' AS table_name, date_trunc('second', created_at) AS created_at,
       strftime(date_trunc('second', created_at), '%m/%d/%Y %H:%M:%S') AS created_text
FROM c_comments
UNION ALL
SELECT 'follows' AS table_name, date_trunc('second', created_at) AS created_at,
       strftime(date_trunc('second', created_at), '%m/%d/%Y %H:%M:%S') AS created_text
FROM c_follows
UNION ALL
SELECT 'likes' AS table_name, date_trunc('second', created_at) AS created_at,
       strftime(date_trunc('second', created_at), '%m/%d/%Y %H:%M:%S') AS created_text
FROM c_likes
UNION ALL
SELECT 'photos' AS table_name, date_trunc('second', created_date) AS created_at,
       strftime(date_trunc('second', created_date), '%m/%d/%Y %H:%M:%S') AS created_text
FROM c_photos
UNION ALL
SELECT 'tags' AS table_name, date_trunc('second', created_at) AS created_at,
       strftime(date_trunc('second', created_at), '%m/%d/%Y %H:%M:%S') AS created_text
FROM c_tags
UNION ALL
SELECT 'users' AS table_name, date_trunc('second', created_at) AS created_at,
       strftime(date_trunc('second', created_at), '%m/%d/%Y %H:%M:%S') AS created_text
FROM c_users
