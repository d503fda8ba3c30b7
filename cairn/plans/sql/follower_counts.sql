-- over clean app tables
SELECT u.id, u.username,
       (SELECT COUNT(*) FROM c_follows f WHERE f.followee_id = u.id) AS followers,
       (SELECT COUNT(*) FROM c_follows f WHERE f.follower_id = u.id) AS following
FROM c_users u
ORDER BY followers DESC, u.id
