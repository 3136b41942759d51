SELECT revision_id, issued_at, location, date, withdrawn FROM clean_revisions
ORDER BY issued_at DESC, revision_id DESC
LIMIT 100
