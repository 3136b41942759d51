SELECT i.*, count(m.date) AS n_rows, avg(workplaces) AS workplaces, avg(residential) AS residential
FROM (SELECT DISTINCT * FROM measure_intervals) i
LEFT JOIN clean_mobility m ON m.country_region = i.country AND m.date BETWEEN date_start AND date_end
GROUP BY ALL
