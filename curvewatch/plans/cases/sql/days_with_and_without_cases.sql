SELECT location, if(coalesce(new_cases, 0) > 0, 'with_cases', 'without_cases') AS kind, count(*) AS n_days
FROM clean_cases
GROUP BY ALL
