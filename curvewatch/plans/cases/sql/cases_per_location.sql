SELECT location, sum(coalesce(new_cases, 0))::BIGINT AS new_cases FROM clean_cases GROUP BY location
