WITH points AS (
  SELECT location, date_trunc('month', date)::DATE AS month_start, day(date) - 1 AS x, ln(new_cases) AS y
  FROM clean_cases WHERE new_cases > 0
)
SELECT
  location,
  month_start,
  count(*) AS n_days,
  exp(avg(y) - avg(x) * covar_pop(x, y) / var_pop(x)) AS start_level,
  exp(covar_pop(x, y) / var_pop(x)) AS daily_factor
FROM points
GROUP BY location, month_start
HAVING count(*) >= 7
