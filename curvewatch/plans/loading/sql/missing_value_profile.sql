-- A row of nulls is added to each table, and left out of the counts, so that an empty table keeps its columns.
WITH cells AS (
  SELECT 'case_reports' AS table_name, *
  FROM (
    SELECT COLUMNS(* EXCLUDE (new_cases))::VARCHAR, if(isnan(new_cases), 'NaN', new_cases::VARCHAR) AS new_cases, 1 AS n
    FROM case_reports UNION ALL BY NAME SELECT 0 AS n
  ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
  UNION ALL
  SELECT 'response_measures', *
  FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS n FROM response_measures UNION ALL BY NAME SELECT 0 AS n)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
  UNION ALL
  SELECT 'mobility_reports', *
  FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS n FROM mobility_reports UNION ALL BY NAME SELECT 0 AS n)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (n))))
)
SELECT
  table_name,
  column_name,
  count(*) FILTER (n = 1) AS n_rows,
  count(*) FILTER (n = 1 AND cell IS NULL) AS n_null,
  count(*) FILTER (cell = '') AS n_empty,
  count(*) FILTER (cell = 'NA') AS n_na,
  count(*) FILTER (cell = 'NaN') AS n_nan
FROM cells
GROUP BY ALL
