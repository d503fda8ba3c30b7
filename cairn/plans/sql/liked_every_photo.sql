-- over clean app tables
SELECT u.id, u.username, (SELECT COUNT(DISTINCT id) FROM c_photos) AS photos_liked
FROM c_users u
WHERE NOT EXISTS (
    SELECT 1 FROM c_photos p
    WHERE NOT EXISTS (SELECT 1 FROM c_likes l WHERE l.user_id = u.id AND l.photo_id = p.id)
)
