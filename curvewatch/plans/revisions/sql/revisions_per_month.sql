SELECT year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_revisions FROM clean_revisions GROUP BY ALL
