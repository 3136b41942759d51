SELECT country, measure, p.start_date, p.end_date, count(*)::INT AS number
FROM merged_measure_periods p JOIN merged_measure_periods earlier USING (country, measure)
WHERE earlier.start_date <= p.start_date
GROUP BY ALL
