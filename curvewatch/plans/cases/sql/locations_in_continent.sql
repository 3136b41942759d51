SELECT location FROM clean_cases GROUP BY location HAVING bool_or(continent = 'Asia')
