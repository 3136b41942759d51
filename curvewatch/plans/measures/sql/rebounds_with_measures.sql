SELECT
  location, run_end, length, next_week_cases,
  list_sort(list_distinct(list(measure))) AS measures
FROM rebounding_runs LEFT JOIN measure_days ON country = location AND date = run_end
GROUP BY location, run_end, length, next_week_cases
