WITH world AS (
    SELECT location, total_cases,
           CASE WHEN regexp_full_match(total_deaths, '-?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END AS deaths
    FROM deaths
    WHERE location = 'World' AND continent IS NULL
)
SELECT location,
       SUM(total_cases) AS total_cases_sum,
       CAST(SUM(deaths) AS BIGINT) AS total_deaths_sum,
       (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(total_cases), 0)) * 100 AS death_percentage
FROM world
GROUP BY location
