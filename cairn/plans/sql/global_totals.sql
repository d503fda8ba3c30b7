WITH countries AS (
    SELECT new_cases,
           CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS deaths
    FROM deaths
    WHERE continent IS NOT NULL
)
SELECT SUM(new_cases) AS total_cases,
       CAST(SUM(deaths) AS BIGINT) AS total_deaths,
       (CAST(SUM(deaths) AS DOUBLE) / NULLIF(SUM(new_cases), 0)) * 100 AS death_percentage
FROM countries
