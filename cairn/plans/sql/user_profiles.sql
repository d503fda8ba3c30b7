-- over clean app tables
SELECT u.id, u.username, u.created_at,
       (SELECT count(DISTINCT p.id) FROM c_photos p WHERE p.user_id = u.id) AS photos_posted,
       (SELECT count(DISTINCT l.photo_id) FROM c_likes l WHERE l.user_id = u.id) AS likes_given,
       (SELECT count(DISTINCT (l.user_id, l.photo_id)) FROM c_likes l JOIN c_photos p ON p.id = l.photo_id WHERE p.user_id = u.id) AS likes_received,
       (SELECT count(DISTINCT c.id) FROM c_comments c WHERE c.user_id = u.id) AS comments_given,
       (SELECT count(DISTINCT c.id) FROM c_comments c JOIN c_photos p ON p.id = c.photo_id WHERE p.user_id = u.id) AS comments_received,
       (SELECT count(DISTINCT f.followee_id) FROM c_follows f WHERE f.follower_id = u.id) AS following,
       (SELECT count(DISTINCT f.follower_id) FROM c_follows f WHERE f.followee_id = u.id) AS followers,
       greatest((SELECT max(created_date) FROM c_photos p WHERE p.user_id = u.id),
                (SELECT max(created_at) FROM c_likes l WHERE l.user_id = u.id),
                (SELECT max(created_at) FROM c_comments c WHERE c.user_id = u.id),
                (SELECT max(created_at) FROM c_follows f WHERE f.follower_id = u.id)) AS last_active_at
FROM c_users u
