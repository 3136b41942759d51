-- The last day of each continuous period of a measure. An open one lasts to the end of the calendar.
WITH intervals AS (
  SELECT country, measure, date_start, CASE WHEN is_open THEN DATE '9999-12-31' ELSE date_end END AS last_day
  FROM parsed_measures
  WHERE date_start <= last_day
)
SELECT DISTINCT country, measure, last_day
FROM intervals i
WHERE NOT EXISTS (
  FROM intervals o
  WHERE o.country = i.country AND o.measure = i.measure AND i.last_day + 1 BETWEEN o.date_start AND o.last_day
)
