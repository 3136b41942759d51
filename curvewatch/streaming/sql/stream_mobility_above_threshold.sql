SELECT country_region, m.date, total_cases, retail_and_recreation, grocery_and_pharmacy, workplaces
FROM clean_mobility m JOIN clean_cases c ON c.location = m.country_region AND c.date = m.date
WHERE level = 'national' AND total_cases > 20000
