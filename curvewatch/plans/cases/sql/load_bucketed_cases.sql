SELECT * FROM load_case_reports
