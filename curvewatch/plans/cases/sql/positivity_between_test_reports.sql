WITH steps AS (
  SELECT location, date, lag(date) OVER w AS previous_date, total_tests - lag(total_tests) OVER w AS new_tests
  FROM reported_test_totals
  WINDOW w AS (PARTITION BY location ORDER BY date)
)
SELECT
  s.*,
  sum(c.new_cases)::BIGINT AS new_cases,
  CASE WHEN new_tests > 0 THEN sum(c.new_cases) / new_tests END AS positivity
FROM steps s JOIN clean_cases c ON c.location = s.location AND c.date > s.previous_date AND c.date <= s.date
GROUP BY s.location, s.date, previous_date, new_tests
