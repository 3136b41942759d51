SELECT DISTINCT country, measure, d.date, new_cases
FROM measure_days d JOIN downward_corrections c ON c.location = d.country AND c.date = d.date
