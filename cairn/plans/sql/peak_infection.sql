SELECT location, population,
       MAX(total_cases) AS highest_infection_count,
       MAX((total_cases / NULLIF(population, 0)) * 100) AS infection_percentage
FROM deaths
WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY infection_percentage DESC NULLS LAST
