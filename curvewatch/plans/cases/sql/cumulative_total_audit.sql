SELECT
  c.location,
  c.date,
  c.new_cases,
  c.total_cases - p.total_cases AS total_change,
  total_change < 0 AS fell,
  c.new_cases IS NOT NULL AND c.new_cases <> total_change AS mismatch
FROM clean_cases c JOIN clean_cases p ON p.location = c.location AND p.date = c.date - 1
WHERE total_change IS NOT NULL AND (fell OR mismatch)
