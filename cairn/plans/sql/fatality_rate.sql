SELECT location, date, total_cases, total_deaths,
       (CAST(CASE WHEN regexp_full_match(total_deaths, '-?[0-9]+') THEN TRY_CAST(total_deaths AS BIGINT) END AS DOUBLE)
        / NULLIF(total_cases, 0)) * 100 AS death_percentage
FROM deaths
WHERE location = 'Trinidad and Tobago' AND continent IS NOT NULL
ORDER BY date
