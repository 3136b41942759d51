SELECT country, measure, count(*) AS n_periods FROM periods_until_lifted GROUP BY ALL HAVING n_periods > 1
