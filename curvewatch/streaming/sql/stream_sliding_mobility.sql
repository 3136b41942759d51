SELECT country_region, date - back::INT AS window_start, count(*) AS n_values, avg(workplaces) AS workplaces
FROM (SELECT *, unnest(range(7)) AS back FROM clean_mobility WHERE workplaces IS NOT NULL)
GROUP BY ALL
