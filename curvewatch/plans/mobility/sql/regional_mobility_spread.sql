SELECT
  country_region,
  date,
  count(workplaces) FILTER (level <> 'national') AS n_values,
  min(workplaces) FILTER (level <> 'national') AS lowest,
  median(workplaces::DOUBLE) FILTER (level <> 'national') AS median,
  max(workplaces) FILTER (level <> 'national') AS highest,
  avg(workplaces) FILTER (level = 'national') AS national
FROM clean_mobility
GROUP BY country_region, date
HAVING n_values > 0
