SELECT location, date, new_cases FROM clean_cases WHERE new_cases < 0
