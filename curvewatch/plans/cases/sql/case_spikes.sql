SELECT c.location, c.date, c.new_cases, median(o.new_cases)::DOUBLE AS usual, count(o.new_cases)::INT AS n_neighbours
FROM clean_cases c JOIN clean_cases o ON o.location = c.location AND abs(o.date - c.date) BETWEEN 1 AND 7
WHERE c.new_cases > 50
GROUP BY c.location, c.date, c.new_cases
HAVING n_neighbours >= 7 AND c.new_cases > 5 * usual
