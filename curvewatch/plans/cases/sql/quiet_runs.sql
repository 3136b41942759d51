-- Runs of zero reports of any length, among the reports with at least 50 cases in all.
WITH numbered AS (
  SELECT
    *,
    row_number() OVER (PARTITION BY location ORDER BY date)
      - row_number() OVER (PARTITION BY location, new_cases ORDER BY date) AS island
  FROM clean_cases WHERE total_cases >= 50
)
SELECT location, min(date) AS run_start, max(date) AS run_end, count(*)::INT AS length
FROM numbered
WHERE new_cases = 0
GROUP BY location, island
