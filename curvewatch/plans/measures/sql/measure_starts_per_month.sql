SELECT measure, year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_starts
FROM measure_starts
GROUP BY ALL
