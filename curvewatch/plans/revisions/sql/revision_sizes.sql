SELECT location, avg(abs(revised - reported)) AS mean_change, max(abs(revised - reported)) AS largest_change
FROM changed_case_counts
GROUP BY location
