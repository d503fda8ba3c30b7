-- over clean app tables
SELECT id, username, created_at FROM c_users
