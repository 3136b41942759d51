SELECT
  country_region,
  min(date) AS first_date,
  max(date) AS last_date,
  (max(date) - min(date) + 1)::INT AS span_days,
  count(DISTINCT date) AS observed_days
FROM clean_mobility
WHERE level = 'national'
GROUP BY country_region
