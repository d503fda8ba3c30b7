-- over clean app tables
SELECT * FROM c_comments
