SELECT country, measure, unnest(generate_series(date_start, date_end, INTERVAL 1 DAY))::DATE AS date
FROM measure_intervals
