SELECT
  location,
  min(date) AS first_date,
  max(date) AS last_date,
  (max(date) - min(date) + 1)::INT AS span_days,
  count(*) AS observed_days
FROM clean_cases
GROUP BY location
