SELECT * FROM clean_revisions r
WHERE NOT EXISTS (
  SELECT 1 FROM clean_revisions later
  WHERE later.location = r.location AND later.date = r.date
    AND (later.issued_at > r.issued_at OR (later.issued_at = r.issued_at AND later.revision_id > r.revision_id))
)
