SELECT location, sum(new_cases)::BIGINT AS new_cases FROM clean_cases
WHERE date >= ANY (SELECT DISTINCT date FROM mobility_reports)
  AND date <= ANY (SELECT DISTINCT date FROM mobility_reports)
GROUP BY location
