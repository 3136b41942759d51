-- The fit on a day is the highest, over all starts up to it, of the lowest mean from that start to any end from it on.
WITH running AS (
  SELECT location, date, total_cases, row_number() OVER w AS n, sum(total_cases) OVER w AS so_far
  FROM clean_cases
  WHERE total_cases IS NOT NULL
  WINDOW w AS (PARTITION BY location ORDER BY date)
), means AS (
  SELECT
    location, b.date, b.total_cases,
    min((b.so_far - a.so_far + a.total_cases) / (b.n - a.n + 1))
      OVER (PARTITION BY location, a.n ORDER BY b.n DESC) AS lowest
  FROM running a JOIN running b USING (location)
  WHERE a.n <= b.n
)
SELECT location, date, total_cases, max(lowest) AS repaired_total FROM means GROUP BY ALL
