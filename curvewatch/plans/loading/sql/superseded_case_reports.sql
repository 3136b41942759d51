SELECT * FROM clean_cases SEMI JOIN case_revisions USING (location, date)
