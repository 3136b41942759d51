SELECT country FROM european_countries
INTERSECT
SELECT country FROM response_measures WHERE regexp_matches(response_measure, '[mM][aA][sS][kK]')
