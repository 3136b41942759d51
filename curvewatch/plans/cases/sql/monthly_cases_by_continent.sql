SELECT continent, year(date)::INT AS year, month(date)::INT AS month, sum(new_cases)::BIGINT AS new_cases
FROM clean_cases
WHERE continent IS NOT NULL
GROUP BY ALL
ORDER BY continent, year, month
