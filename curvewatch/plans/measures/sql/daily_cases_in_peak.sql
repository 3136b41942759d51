SELECT date, continent, new_cases
FROM daily_cases_by_continent JOIN peak_measure_days USING (date)
WHERE continent IN ('Europe', 'North America')
