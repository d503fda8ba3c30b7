-- over clean app tables
, paths AS (
    SELECT a.follower_id AS user_id, b.followee_id AS suggested, count(DISTINCT a.followee_id) AS followed_by
    FROM c_follows a JOIN c_follows b ON b.follower_id = a.followee_id
    WHERE b.followee_id <> a.follower_id
      AND a.follower_id IN (SELECT id FROM c_users) AND b.followee_id IN (SELECT id FROM c_users)
      AND NOT EXISTS (SELECT 1 FROM c_follows f WHERE f.follower_id = a.follower_id AND f.followee_id = b.followee_id)
    GROUP BY 1, 2
)
SELECT user_id, suggested, (SELECT min(username) FROM c_users WHERE id = suggested), followed_by,
       row_number() OVER (PARTITION BY user_id ORDER BY followed_by DESC, suggested) AS suggestion_rank
FROM paths QUALIFY suggestion_rank <= 10
