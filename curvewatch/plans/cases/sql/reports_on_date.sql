SELECT location, date, new_cases, total_cases FROM clean_cases WHERE date = DATE '2020-04-01'
