WITH numbered AS (
  SELECT *, date - (dense_rank() OVER (PARTITION BY country, measure ORDER BY date))::INT AS island FROM measure_days
), periods AS (
  SELECT country, measure, min(date) AS start_date, max(date) AS end_date
  FROM numbered GROUP BY country, measure, island
)
SELECT p.*, count(*) AS n_intervals
FROM periods p JOIN measure_intervals USING (country, measure)
WHERE date_start BETWEEN start_date AND end_date
GROUP BY ALL
