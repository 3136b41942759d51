SELECT continent, (isodow(date) - 1)::INT AS weekday, sum(new_cases)::BIGINT AS new_cases
FROM daily_cases_by_continent
GROUP BY ALL
