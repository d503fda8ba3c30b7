SELECT location,
       MAX(CASE WHEN regexp_full_match(total_deaths, '-?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END) AS total_death_count
FROM deaths
WHERE continent IS NOT NULL
GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
