SELECT country, measure, last_day + 1 AS watch_from, last_day + 14 AS watch_until
FROM periods_until_lifted
WHERE year(last_day + 14) <= 9999
