WITH records AS (
  SELECT
    line_id,
    release_date,
    regexp_full_match(body || ',', '(("([^"]|"")*"|[^,"]*),){10}') AS well_formed,
    list_transform(
      regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
  FROM mobility_lines
  WHERE body <> '' AND split_part(body, ',', 1) NOT IN ('country_region', '"country_region"')
), typed AS (
  SELECT
    *,
    CASE WHEN regexp_full_match(fields[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[4] >= '0001'
         THEN try_cast(fields[4] AS DATE) END AS date,
    list_transform(fields[5:], lambda f: try_cast(regexp_extract(f, '^-?[0-9]{1,9}$') AS INT)) AS changes
  FROM records
)
SELECT
  line_id,
  release_date,
  CASE WHEN NOT well_formed THEN 'malformed' WHEN fields[1] = '' THEN 'no_country'
       WHEN date IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
  fields[1] AS country_region,
  nullif(fields[2], '') AS sub_region_1,
  nullif(fields[3], '') AS sub_region_2,
  date,
  changes[1] AS retail_and_recreation,
  changes[2] AS grocery_and_pharmacy,
  changes[3] AS parks,
  changes[4] AS transit_stations,
  changes[5] AS workplaces,
  changes[6] AS residential
FROM typed
