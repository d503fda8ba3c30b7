-- over clean app tables
SELECT 'comments' AS table_name, (SELECT COUNT(*) FROM comments) AS rows_read,
       (SELECT COUNT(*) FROM c_comments) AS rows_loaded,
       (SELECT COUNT(*) FROM comments) - (SELECT COUNT(*) FROM c_comments) AS rows_rejected
UNION ALL
SELECT 'follows' AS table_name, (SELECT COUNT(*) FROM follows) AS rows_read,
       (SELECT COUNT(*) FROM c_follows) AS rows_loaded,
       (SELECT COUNT(*) FROM follows) - (SELECT COUNT(*) FROM c_follows) AS rows_rejected
UNION ALL
SELECT 'likes' AS table_name, (SELECT COUNT(*) FROM likes) AS rows_read,
       (SELECT COUNT(*) FROM c_likes) AS rows_loaded,
       (SELECT COUNT(*) FROM likes) - (SELECT COUNT(*) FROM c_likes) AS rows_rejected
UNION ALL
SELECT 'photo_tags' AS table_name, (SELECT COUNT(*) FROM photo_tags) AS rows_read,
       (SELECT COUNT(*) FROM c_photo_tags) AS rows_loaded,
       (SELECT COUNT(*) FROM photo_tags) - (SELECT COUNT(*) FROM c_photo_tags) AS rows_rejected
UNION ALL
SELECT 'photos' AS table_name, (SELECT COUNT(*) FROM photos) AS rows_read,
       (SELECT COUNT(*) FROM c_photos) AS rows_loaded,
       (SELECT COUNT(*) FROM photos) - (SELECT COUNT(*) FROM c_photos) AS rows_rejected
UNION ALL
SELECT 'tags' AS table_name, (SELECT COUNT(*) FROM tags) AS rows_read,
       (SELECT COUNT(*) FROM c_tags) AS rows_loaded,
       (SELECT COUNT(*) FROM tags) - (SELECT COUNT(*) FROM c_tags) AS rows_rejected
UNION ALL
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM users) AS rows_read,
       (SELECT COUNT(*) FROM c_users) AS rows_loaded,
       (SELECT COUNT(*) FROM users) - (SELECT COUNT(*) FROM c_users) AS rows_rejected
