-- Each location's days are gone through one by one, and its whole list of earlier days is rescaled every time.
WITH RECURSIVE days AS (
  SELECT location, date, c.new_cases, usual, row_number() OVER (PARTITION BY location ORDER BY date) AS step
  FROM clean_cases c LEFT JOIN case_spikes USING (location, date)
  WHERE c.new_cases IS NOT NULL
), walk AS (
  SELECT DISTINCT location, 0::BIGINT AS step, []::DOUBLE[] AS adjusted, 0::BIGINT AS unplaced FROM days
  UNION ALL
  SELECT
    location,
    step,
    list_append(list_transform(adjusted, lambda a: a * greatest(held + new_cases - own, 0) / greatest(held, 1)), own),
    least(held + new_cases, 0)::BIGINT
  FROM (
    SELECT
      d.*,
      adjusted,
      round(coalesce(list_sum(adjusted), 0)) AS held,
      greatest(if(held > 0, coalesce(usual, new_cases), new_cases), 0) AS own
    FROM walk w JOIN days d ON d.location = w.location AND d.step = w.step + 1
  )
), finished AS (
  SELECT location, arg_max(adjusted, step) AS adjusted FROM walk GROUP BY location
)
SELECT location, date, new_cases, finished.adjusted[step] AS adjusted_cases, unplaced
FROM days JOIN walk USING (location, step) JOIN finished USING (location)
