-- over clean app tables
SELECT 'comments' AS table_name, (SELECT COUNT(*) FROM c_comments) AS rows_written
UNION ALL
SELECT 'follows' AS table_name, (SELECT COUNT(*) FROM c_follows) AS rows_written
UNION ALL
SELECT 'likes' AS table_name, (SELECT COUNT(*) FROM c_likes) AS rows_written
UNION ALL
SELECT 'photo_tags' AS table_name, (SELECT COUNT(*) FROM c_photo_tags) AS rows_written
UNION ALL
SELECT 'photos' AS table_name, (SELECT COUNT(*) FROM c_photos) AS rows_written
UNION ALL
SELECT 'tags' AS table_name, (SELECT COUNT(*) FROM c_tags) AS rows_written
UNION ALL
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM c_users) AS rows_written
