SELECT m.date, country_region, retail_and_recreation, grocery_and_pharmacy, workplaces
FROM clean_mobility m JOIN clean_cases c ON c.location = m.country_region AND c.date = m.date
WHERE country_region = 'Indonesia' AND sub_region_1 IS NULL AND total_cases > 20000
ORDER BY m.date
