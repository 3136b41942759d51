SELECT row_number() OVER (ORDER BY new_cases DESC, date, location)::INT AS rank, location, date, new_cases
FROM clean_cases
WHERE continent IS NOT NULL AND new_cases IS NOT NULL
QUALIFY rank <= 10
