SELECT location,
       CAST(SUM(CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END) AS BIGINT)
           AS total_death_count
FROM deaths
WHERE continent IS NOT NULL AND location NOT IN ('World', 'European Union', 'International')
GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
