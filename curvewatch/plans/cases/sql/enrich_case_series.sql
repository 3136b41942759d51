WITH marked AS (
  SELECT *, count(*) FILTER (coalesce(new_cases, 1) <> 0) OVER (PARTITION BY location ORDER BY date) AS n_breaks
  FROM clean_cases
)
SELECT
  location, date, new_cases, total_cases,
  (count(*) FILTER (new_cases = 0) OVER (PARTITION BY location, n_breaks ORDER BY date))::INT AS consecutive_zero_cases,
  cases_ahead AS total_cases_7_days
FROM marked JOIN cases_in_coming_days USING (location, date)
