SELECT country, response_measure AS measure, count(DISTINCT days) AS n_notices
FROM (SELECT *, list_sort(list_distinct(coalesce(datevar, []))) AS days FROM measure_notices)
GROUP BY ALL
