WITH used AS (
  SELECT measure, sum(new_cases) FILTER (c.date < s.date) AS earlier, sum(new_cases) FILTER (c.date >= s.date) AS later
  FROM measure_starts s JOIN clean_cases c ON c.location = s.country AND c.date - s.date BETWEEN -14 AND 13
  GROUP BY country, measure, s.date
  HAVING count(new_cases) = 28
)
SELECT
  measure,
  count(*) AS n_starts,
  sum(earlier)::BIGINT AS cases_before,
  sum(later)::BIGINT AS cases_after,
  count(*) FILTER (later < earlier) AS n_fell
FROM used
GROUP BY measure
