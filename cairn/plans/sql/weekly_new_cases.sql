WITH days AS (
    SELECT DISTINCT location, date, new_cases FROM deaths WHERE continent IS NOT NULL
)
SELECT location, date, new_cases,
       AVG(new_cases) OVER (PARTITION BY location ORDER BY CAST(date AS DATE)
                            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS new_cases_7day_avg
FROM days
ORDER BY location, date
