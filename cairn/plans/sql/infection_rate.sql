SELECT location, date, population, total_cases,
       (total_cases / NULLIF(population, 0)) * 100 AS infection_percentage
FROM deaths
WHERE location = 'Trinidad and Tobago' AND continent IS NOT NULL
ORDER BY date
