WITH days AS (SELECT DISTINCT * FROM measure_days)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS country_days, count(DISTINCT country) AS n_countries
FROM days a JOIN days b USING (country, date)
WHERE a.measure < b.measure
GROUP BY ALL
