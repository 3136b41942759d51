SELECT country, response_measure AS measure, date_start, date_end FROM response_measures
WHERE response_measure IN ('StayHome', 'StayHomeElderly', 'NightCurfew')
