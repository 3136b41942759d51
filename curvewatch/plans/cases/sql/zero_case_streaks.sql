WITH numbered AS (
  SELECT *, date - (row_number() OVER (PARTITION BY location, new_cases ORDER BY date))::INT AS island FROM clean_cases
)
SELECT
  location, date, new_cases,
  if(new_cases = 0, row_number() OVER (PARTITION BY location, new_cases, island ORDER BY date), 0)::INT AS streak
FROM numbered
