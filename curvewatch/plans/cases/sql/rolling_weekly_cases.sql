SELECT
  c.location,
  c.date,
  (sum(o.new_cases) FILTER (c.date - o.date < 7))::BIGINT AS week_cases,
  (count(o.new_cases) FILTER (c.date - o.date < 7))::INT AS n_known,
  (sum(o.new_cases) FILTER (c.date - o.date >= 7))::BIGINT AS previous_week_cases,
  CASE WHEN count(o.new_cases) = 14 AND previous_week_cases > 0 THEN week_cases / previous_week_cases END AS growth
FROM clean_cases c JOIN clean_cases o ON o.location = c.location AND c.date - o.date BETWEEN 0 AND 13
GROUP BY c.location, c.date
