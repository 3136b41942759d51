WITH categories(names) AS (
  SELECT ['country_region', 'sub_region_1', 'sub_region_2', 'date', 'retail_and_recreation', 'grocery_and_pharmacy',
          'parks', 'transit_stations', 'workplaces', 'residential']
), layouts(table_name, names) AS (
  SELECT unnest(['cases', 'case_documents']),
         ['location', 'continent', 'date', 'new_cases', 'total_cases', 'total_tests']
  UNION ALL SELECT 'measures', ['country', 'measure', 'date_start', 'date_end']
  UNION ALL SELECT unnest(['mobility', 'mobility_releases']), names FROM categories
), records(table_name, texts, typed) AS (
  SELECT
    'cases',
    [location, r.continent, date::TEXT, if(isnan(r.new_cases), 'NaN', r.new_cases::TEXT), r.total_cases::TEXT,
     r.total_tests],
    [location, c.continent, date::TEXT, c.new_cases::TEXT, c.total_cases::TEXT, c.total_tests::TEXT]
  FROM (SELECT DISTINCT * FROM case_reports) r JOIN clean_cases c USING (location, date)
  UNION ALL
  SELECT
    'measures', [country, measure, raw_date_start, raw_date_end], [country, measure, date_start::TEXT, date_end::TEXT]
  FROM parsed_measures
  UNION ALL
  SELECT
    'mobility',
    texts,
    [texts[1], nullif(texts[2], ''), nullif(texts[3], ''), texts[4]]
      || list_transform(texts[5:], lambda t: if(regexp_full_match(t, '-?[0-9]{1,9}'), t, NULL))
  FROM (SELECT [*COLUMNS(*)] AS texts FROM (SELECT DISTINCT COLUMNS(*)::TEXT FROM mobility_reports))
  UNION ALL
  SELECT
    table_name,
    list_transform(names, lambda n: coalesce(doc ->> ('/' || n || '/$numberDouble'), doc ->> ('/' || n))),
    [location, continent, date::TEXT, new_cases::TEXT, total_cases::TEXT, total_tests::TEXT]
  FROM (SELECT *, if(status = 'malformed', NULL, body) AS doc FROM parsed_documents JOIN case_documents USING (line_id))
  JOIN layouts ON table_name = 'case_documents'
  UNION ALL
  SELECT
    'mobility_releases',
    texts,
    list_transform(texts[:3], lambda t: nullif(t, ''))
      || [if(regexp_full_match(texts[4], '\d{4}-\d\d-\d\d') AND texts[4] >= '0001',
             try_cast(texts[4] AS DATE), NULL)::TEXT]
      || list_transform(texts[5:], lambda t: if(regexp_full_match(t, '-?[0-9]{1,9}'), t, NULL))
  FROM (
    SELECT list_transform(
      regexp_extract_all(if(status = 'malformed', NULL, body || ','), '("(?:[^"]|"")*"|[^,"]*),', 1),
      lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
    ) AS texts
    FROM parsed_release_lines JOIN mobility_lines USING (line_id)
  )
), cells AS (
  SELECT table_name, column_name, r.table_name IS NOT NULL AS is_row, texts[place] AS text,
         is_row AND typed[place] IS NULL AS is_missing
  FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM layouts)
  LEFT JOIN records r USING (table_name)
)
SELECT
  table_name,
  column_name,
  count(*) FILTER (is_row) AS n_rows,
  count(*) FILTER (is_missing AND text IS NULL) AS n_null,
  count(*) FILTER (is_missing AND text = '') AS n_empty,
  count(*) FILTER (is_missing AND text = 'NA') AS n_na,
  count(*) FILTER (is_missing AND text = 'NaN') AS n_nan,
  count(*) FILTER (is_missing AND text NOT IN ('', 'NA', 'NaN')) AS n_unreadable
FROM cells
GROUP BY ALL
