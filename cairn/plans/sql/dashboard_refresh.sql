SELECT 'dash_global_totals' AS extract_name, CAST(1 AS BIGINT) AS row_count
UNION ALL
SELECT 'dash_deaths_by_location', COUNT(DISTINCT location)
FROM deaths
WHERE continent IS NOT NULL AND location NOT IN ('World', 'European Union', 'International')
UNION ALL
SELECT 'dash_infection_by_location', COUNT(*) FROM (SELECT DISTINCT location, population FROM deaths)
UNION ALL
SELECT 'dash_infection_by_date', COUNT(*) FROM (SELECT DISTINCT location, population, date FROM deaths)
