WITH means AS (
  SELECT [country_region, sub_region_1, sub_region_2] AS area, category, date, avg(change) AS observed,
         dense_rank() OVER (ORDER BY area, category) AS series
  FROM mobility_values WHERE change IS NOT NULL
  GROUP BY area, category, date
), trends AS (
  SELECT series, date + shift::INT AS date, avg(observed) AS trend
  FROM means, range(-3, 4) shifts(shift)
  GROUP BY ALL
  HAVING count(*) = 7
), swings AS (
  SELECT series, dayofweek(date) AS weekday, avg(observed - trend) AS swing
  FROM means JOIN trends USING (series, date)
  GROUP BY ALL
), effects AS (
  SELECT series, weekday, swing - avg(swing) OVER (PARTITION BY series) AS weekday_effect
  FROM swings
  QUALIFY count(*) OVER (PARTITION BY series) = 7
), parts AS (
  SELECT area, category, m.date, observed, trend, weekday_effect, observed - trend - weekday_effect AS remainder
  FROM means m LEFT JOIN trends USING (series, date)
  LEFT JOIN effects e ON e.series = m.series AND e.weekday = dayofweek(m.date)
)
SELECT
  area[1] AS country_region, area[2] AS sub_region_1, area[3] AS sub_region_2, category, date,
  if(abs(observed) <= 1e-9, 0, observed) AS observed,
  if(abs(trend) <= 1e-9, 0, trend) AS trend,
  if(abs(weekday_effect) <= 1e-9, 0, weekday_effect) AS weekday_effect,
  if(abs(remainder) <= 1e-9, 0, remainder) AS remainder
FROM parts
