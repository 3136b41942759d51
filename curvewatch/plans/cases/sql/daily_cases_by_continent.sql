SELECT continent, date, sum(new_cases)::BIGINT AS new_cases FROM clean_cases
WHERE continent IS NOT NULL
GROUP BY ALL
ORDER BY continent, date
