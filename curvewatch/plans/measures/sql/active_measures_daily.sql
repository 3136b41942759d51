SELECT
  d.measure,
  d.date,
  count(*) AS n_intervals,
  count(DISTINCT d.country) AS n_countries,
  count(DISTINCT d.country) - count(DISTINCT p.country) AS n_started
FROM measure_days d
LEFT JOIN (SELECT DISTINCT * FROM measure_days) p
  ON p.country = d.country AND p.measure = d.measure AND p.date = d.date - 1
GROUP BY d.measure, d.date
