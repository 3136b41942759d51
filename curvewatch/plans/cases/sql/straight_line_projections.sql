SELECT location, date AS latest_date, total_cases + 7 * new_cases AS projected_total FROM clean_cases
WHERE projected_total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1
