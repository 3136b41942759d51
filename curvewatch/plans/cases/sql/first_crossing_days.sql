SELECT location, threshold::BIGINT AS threshold, date AS first_date, total_cases
FROM (SELECT *, unnest([10, 50, 10000, 20000]) AS threshold FROM clean_cases)
WHERE total_cases > threshold
QUALIFY row_number() OVER (PARTITION BY location, threshold ORDER BY date) = 1
