SELECT location FROM clean_cases
WHERE date = DATE '2020-04-01' AND continent IN ('Asia', 'Europe') AND total_cases > 10
