WITH grid AS (
  SELECT location, unnest((SELECT list(date) FROM reports_per_day)) AS date FROM date_coverage
)
SELECT
  location,
  date,
  c.date IS NOT NULL AS reported,
  new_cases,
  arg_max(total_cases, date) OVER (PARTITION BY location ORDER BY date) AS last_total
FROM grid LEFT JOIN clean_cases c USING (location, date)
