SELECT DISTINCT location AS country FROM case_reports WHERE continent = 'Europe'
