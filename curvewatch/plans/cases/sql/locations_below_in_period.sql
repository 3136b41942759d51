SELECT location FROM clean_cases
WHERE continent = 'Africa' AND date BETWEEN DATE '2020-04-01' AND DATE '2020-04-20'
GROUP BY location
HAVING min(total_cases) < 10000
