SELECT issued_at::DATE AS issued_on, withdrawn, count(*) AS n_revisions FROM clean_revisions GROUP BY ALL ORDER BY ALL
