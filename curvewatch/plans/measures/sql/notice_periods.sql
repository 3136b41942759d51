SELECT country, measure, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date)::INT AS n_days
FROM (
  SELECT *, date - (dense_rank() OVER (PARTITION BY country, measure ORDER BY date))::INT AS island FROM notice_days
)
GROUP BY country, measure, island
