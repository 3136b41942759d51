SELECT location, date, new_cases, total_cases
FROM case_revision_history
WHERE NOT withdrawn
  AND coalesce(valid_from <= TIMESTAMP '2020-08-21', date <= DATE '2020-08-21')
  AND coalesce(valid_to > TIMESTAMP '2020-08-21', true)
UNION ALL
SELECT location, date, new_cases, total_cases FROM clean_cases ANTI JOIN clean_revisions USING (location, date)
WHERE date <= DATE '2020-08-21'
