WITH days AS (
  SELECT *, count(*) FILTER (reported) OVER (PARTITION BY location ORDER BY date) AS n_reports
  FROM case_calendar_grid
)
SELECT
  location,
  min(date) AS gap_start,
  max(date) AS gap_end,
  count(*)::INT AS n_days,
  max(date) = (SELECT max(date) FROM case_reports) AS ongoing
FROM days
WHERE NOT reported AND n_reports > 0
GROUP BY location, n_reports
