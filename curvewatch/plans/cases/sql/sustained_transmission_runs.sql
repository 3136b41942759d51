WITH numbered AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY location ORDER BY date)
      - row_number() OVER (PARTITION BY location, new_cases > 100 ORDER BY date) AS island
  FROM clean_cases
)
SELECT location, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS length
FROM numbered
WHERE new_cases > 100
GROUP BY location, island
HAVING count(*) >= 14
