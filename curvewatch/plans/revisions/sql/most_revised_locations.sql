SELECT row_number() OVER (ORDER BY count(*) DESC, location)::INT AS rank, location, count(*) AS n_revisions
FROM clean_revisions
GROUP BY location
QUALIFY rank <= 10
