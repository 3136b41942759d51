SELECT
  (date - first_date)::INT AS days_since,
  count(DISTINCT country_region) AS n_countries,
  avg(retail_and_recreation) AS retail_and_recreation,
  avg(grocery_and_pharmacy) AS grocery_and_pharmacy,
  avg(workplaces) AS workplaces
FROM clean_mobility JOIN d_days ON location = country_region
WHERE level = 'national'
GROUP BY days_since
