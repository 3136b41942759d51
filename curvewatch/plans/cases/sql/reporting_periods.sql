SELECT location, min(date) AS start_date, max(date) AS end_date
FROM (SELECT *, date - (row_number() OVER (PARTITION BY location ORDER BY date))::INT AS island FROM clean_cases)
GROUP BY location, island
