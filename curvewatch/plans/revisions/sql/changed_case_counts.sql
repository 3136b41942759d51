SELECT location, date, revision_id, r.new_cases AS revised, c.new_cases AS reported
FROM clean_revisions r JOIN clean_cases c USING (location, date)
WHERE NOT withdrawn AND r.new_cases <> c.new_cases
