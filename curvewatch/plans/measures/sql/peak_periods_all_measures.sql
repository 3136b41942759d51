WITH peaks AS (
  SELECT continent, measure, date, count(*) AS n_active
  FROM measure_days JOIN store_continent_directory USING (country)
  GROUP BY continent, measure, date
  QUALIFY rank() OVER (PARTITION BY continent, measure ORDER BY n_active DESC) = 1
)
SELECT continent, measure, min(date) AS start_date, max(date) AS end_date, n_active
FROM (SELECT *, date - (row_number() OVER (PARTITION BY continent, measure ORDER BY date))::INT AS island FROM peaks)
GROUP BY continent, measure, island, n_active
