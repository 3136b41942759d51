SELECT i.*, count(c.date) AS n_days, sum(new_cases)::BIGINT AS new_cases
FROM (SELECT DISTINCT * FROM measure_intervals) i
LEFT JOIN clean_cases c ON c.location = i.country AND c.date BETWEEN date_start AND date_end
GROUP BY ALL
