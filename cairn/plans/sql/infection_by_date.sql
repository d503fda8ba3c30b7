SELECT location, population, date,
       MAX(total_cases) AS highest_infection_count,
       MAX((total_cases / NULLIF(population, 0)) * 100) AS percent_population_infected
FROM deaths
GROUP BY location, population, date
ORDER BY percent_population_infected DESC NULLS LAST
