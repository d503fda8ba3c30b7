-- Each country and month: the sums and peaks of both panels, one row per location and day.
WITH d AS (
    SELECT DISTINCT ON (location, date) location, date, population, new_cases,
           CASE WHEN regexp_full_match(new_deaths, '-?[0-9]+') THEN TRY_CAST(new_deaths AS BIGINT) END AS new_deaths
    FROM deaths
    WHERE continent IS NOT NULL AND location NOT IN ('World', 'European Union', 'International')
), v AS (
    SELECT DISTINCT ON (location, date) location, date,
           CASE WHEN regexp_full_match(new_vaccinations, '-?[0-9]+') THEN TRY_CAST(new_vaccinations AS BIGINT) END AS doses,
           CASE WHEN regexp_full_match(people_vaccinated, '-?[0-9]+') THEN TRY_CAST(people_vaccinated AS BIGINT) END AS people
    FROM vaccinations
), m AS (
    SELECT d.location, date_trunc('month', d.date)::DATE AS month, max(population) AS population, sum(new_cases) AS cases,
           sum(new_deaths)::BIGINT AS deaths, sum(doses)::BIGINT AS doses, max(people) AS people
    FROM d LEFT JOIN v ON v.location = d.location AND v.date = d.date
    GROUP BY ALL
)
SELECT location, month, population, cases, deaths, doses, people,
       cases / nullif(population, 0) * 1000000, deaths::DOUBLE / nullif(population, 0) * 1000000,
       people::DOUBLE / nullif(population, 0) * 100
FROM m
