SELECT location, date, new_cases, total_cases FROM clean_cases QUALIFY rank() OVER (ORDER BY date DESC) = 1
