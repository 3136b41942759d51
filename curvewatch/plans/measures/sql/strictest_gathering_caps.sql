SELECT country, min(try_cast(digits AS BIGINT)) AS lowest_cap
FROM (SELECT country, regexp_extract(response_measure, 'Cap([0-9]+)', 1) AS digits FROM response_measures)
WHERE digits <> ''
GROUP BY country
