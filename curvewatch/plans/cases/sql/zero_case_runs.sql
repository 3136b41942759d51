WITH numbered AS (
  SELECT location, date, date - (row_number() OVER (PARTITION BY location ORDER BY date))::INT AS island
  FROM clean_cases WHERE new_cases = 0
)
SELECT
  location,
  min(date) AS run_start,
  max(date) AS run_end,
  count(*)::INT AS length,
  row_number() OVER (PARTITION BY location ORDER BY island DESC) = 1 AS is_last
FROM numbered
GROUP BY location, island
HAVING count(*) >= 14
