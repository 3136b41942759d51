WITH marked AS (
  SELECT *, issued_at > lag(issued_at) OVER (PARTITION BY location ORDER BY issued_at) + INTERVAL 30 MINUTE AS opens
  FROM clean_revisions
)
SELECT
  location,
  min(issued_at) AS first_issued,
  max(issued_at) AS last_issued,
  count(*) AS n_revisions,
  count(*) FILTER (withdrawn) AS n_withdrawn,
  min(date) AS earliest_date
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY issued_at) AS sitting FROM marked)
GROUP BY location, sitting
