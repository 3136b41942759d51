WITH sums AS (
  SELECT
    CASE grouping(continent, location) WHEN 0 THEN 'location' WHEN 1 THEN 'continent' ELSE 'world' END AS level,
    continent,
    location,
    date_trunc('month', date)::DATE AS month_start,
    sum(new_cases)::BIGINT AS new_cases
  FROM clean_cases
  WHERE continent IS NOT NULL
  GROUP BY month_start, ROLLUP (continent, location)
)
SELECT s.*, s.new_cases / nullif(if(s.level = 'location', c.new_cases, w.new_cases), 0) AS share
FROM sums s
LEFT JOIN sums c ON c.level = 'continent' AND c.month_start = s.month_start AND c.continent = s.continent
LEFT JOIN sums w ON w.level = 'world' AND w.month_start = c.month_start
