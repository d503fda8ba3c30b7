-- over clean app tables
SELECT COUNT(*) AS total_posts
FROM c_photos p
JOIN c_users u ON u.id = p.user_id
