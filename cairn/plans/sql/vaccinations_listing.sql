SELECT * FROM vaccinations WHERE continent IS NOT NULL ORDER BY location, date
