-- over clean app tables
SELECT strftime(created_at, '%A') AS day_of_week, COUNT(*) AS registered_users
FROM c_users
GROUP BY day_of_week
ORDER BY registered_users DESC
