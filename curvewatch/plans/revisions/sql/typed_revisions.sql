SELECT * FROM clean_revisions
