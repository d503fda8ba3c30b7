-- over clean app tables
, hours AS (
    SELECT hour(created_at) AS hour FROM c_likes
    UNION
    SELECT hour(created_at) FROM c_comments
)
SELECT CAST(h.hour AS BIGINT) AS hour,
       (SELECT COUNT(*) FROM c_likes l WHERE hour(l.created_at) = h.hour) AS likes,
       (SELECT COUNT(*) FROM c_comments c WHERE hour(c.created_at) = h.hour) AS comments
FROM hours h
ORDER BY hour
