SELECT location, continent, date, new_cases, total_cases, total_tests FROM case_reports
