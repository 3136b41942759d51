WITH windows AS (
  SELECT location, max(run_end) + 1 AS start_date, max(run_end) + 8 AS end_date, max(length) AS longest_streak
  FROM quiet_runs WHERE length >= 14 GROUP BY location
)
SELECT w.*, sum(new_cases)::BIGINT AS window_cases, coalesce(sum(new_cases) > 50, false) AS second_wave
FROM windows w LEFT JOIN clean_cases c ON c.location = w.location AND c.date BETWEEN start_date AND end_date
GROUP BY ALL
