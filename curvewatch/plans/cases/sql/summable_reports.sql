SELECT DISTINCT location, date, new_cases FROM case_reports WHERE new_cases IS NULL OR NOT isnan(new_cases)
