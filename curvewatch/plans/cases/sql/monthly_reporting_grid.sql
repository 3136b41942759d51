SELECT location, date_trunc('month', date)::DATE AS month_start, count(*) FILTER (reported) AS n_reports
FROM case_calendar_grid
GROUP BY ALL
