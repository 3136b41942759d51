SELECT continent, date, count(*) AS n_locations, sum(new_cases)::BIGINT AS new_cases
FROM winning_revisions
WHERE NOT withdrawn AND continent IS NOT NULL
GROUP BY ALL
