SELECT date, continent, new_cases FROM daily_cases_by_continent
WHERE continent IN ('Europe', 'North America') AND date BETWEEN DATE '2020-07-27' AND DATE '2020-08-01'
ORDER BY continent, date
