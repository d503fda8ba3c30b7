-- over clean app tables
, acts AS (
    SELECT user_id, created_date AS at FROM c_photos UNION ALL
    SELECT user_id, created_at FROM c_likes UNION ALL
    SELECT user_id, created_at FROM c_comments UNION ALL
    SELECT follower_id, created_at FROM c_follows
), active AS (
    SELECT DISTINCT u.id, date_trunc('month', u.created_at)::DATE AS cohort_month, date_trunc('month', a.at)::DATE AS month
    FROM c_users u JOIN acts a ON a.user_id = u.id
    WHERE date_trunc('month', a.at) >= date_trunc('month', u.created_at)
), cohorts AS (
    SELECT date_trunc('month', created_at)::DATE AS cohort_month, count(DISTINCT id) AS cohort_users FROM c_users GROUP BY 1
), months AS (
    SELECT unnest(generate_series((SELECT min(cohort_month) FROM cohorts), (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
)
SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month) AS months_since_signup, c.cohort_users,
       count(a.id) AS active_users, count(a.id) * 100.0::DOUBLE / c.cohort_users AS retention_pct
FROM cohorts c JOIN months m ON m.month >= c.cohort_month
LEFT JOIN active a ON a.cohort_month = c.cohort_month AND a.month = m.month
GROUP BY c.cohort_month, m.month, c.cohort_users
