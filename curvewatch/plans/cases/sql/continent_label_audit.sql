WITH labels AS (
  SELECT
    location, continent, count(*) AS n_days,
    row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, continent NULLS LAST) AS place
  FROM clean_cases
  GROUP BY location, continent
)
SELECT location, rare.continent, rare.n_days, usual.continent AS usual_continent
FROM labels rare JOIN labels usual USING (location)
WHERE rare.n_days < usual.n_days AND usual.place = 1
