SELECT location, (max(date) - min(date) + 1)::INT AS span_days, count(*) AS observed_days
FROM clean_cases
WHERE total_cases >= 50
GROUP BY location
HAVING observed_days < span_days
