SELECT r.*, sum(new_cases)::BIGINT AS next_week_cases
FROM quiet_runs r JOIN clean_cases c ON c.location = r.location AND c.date - r.run_end BETWEEN 1 AND 7
WHERE length >= 14
GROUP BY ALL
HAVING next_week_cases > 50
