SELECT year, month, sum(new_cases)::BIGINT AS new_cases
FROM monthly_cases_by_continent
GROUP BY ALL
ORDER BY year, month
