SELECT date, continent, new_cases FROM daily_cases_by_continent d
WHERE continent IN ('Europe', 'North America')
  AND EXISTS (SELECT 1 FROM peak_measure_days p WHERE p.date <= d.date)
  AND EXISTS (SELECT 1 FROM peak_measure_days p WHERE p.date >= d.date)
