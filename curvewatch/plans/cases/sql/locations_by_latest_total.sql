SELECT location, date, total_cases FROM clean_cases
WHERE total_cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1
ORDER BY total_cases DESC, location
