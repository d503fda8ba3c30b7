-- over clean app tables
, carried AS (
    SELECT DISTINCT t.id AS tag_id, t.tag_name, p.id AS photo_id
    FROM c_photo_tags x JOIN c_tags t ON t.id = x.tag_id JOIN c_photos p ON p.id = x.photo_id
)
SELECT tag_id, tag_name, count(*) AS photo_count,
       avg((SELECT count(DISTINCT l.user_id) FROM c_likes l WHERE l.photo_id = carried.photo_id)) AS average_likes,
       avg((SELECT count(DISTINCT c.id) FROM c_comments c WHERE c.photo_id = carried.photo_id)) AS average_comments
FROM carried GROUP BY tag_id, tag_name
