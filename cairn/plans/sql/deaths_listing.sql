SELECT * FROM deaths ORDER BY location NULLS FIRST, date NULLS FIRST
