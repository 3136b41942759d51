SELECT country, s.date, measure, total_cases
FROM measure_starts s JOIN clean_cases c ON c.location = s.country AND c.date = s.date
