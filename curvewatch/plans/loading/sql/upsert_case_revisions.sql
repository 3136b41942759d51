SELECT c.*, NULL::BIGINT AS revision_id FROM clean_cases c ANTI JOIN clean_revisions USING (location, date)
UNION ALL BY NAME
SELECT * EXCLUDE (issued_at, withdrawn) FROM winning_revisions WHERE NOT withdrawn
