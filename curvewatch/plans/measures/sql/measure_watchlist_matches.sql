SELECT rule, country, count(*) AS n_rows, count(*) FILTER (by_name) AS n_by_name FROM watchlisted_measures GROUP BY ALL
