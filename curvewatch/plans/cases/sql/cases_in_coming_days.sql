SELECT c.location, c.date, (sum(o.new_cases) FILTER (o.date > c.date))::BIGINT AS cases_ahead
FROM clean_cases c JOIN clean_cases o ON o.location = c.location AND o.date - c.date BETWEEN 0 AND 7
GROUP BY ALL
