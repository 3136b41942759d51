WITH means AS (
  SELECT [country_region, sub_region_1, sub_region_2] AS area, category, date, avg(change) AS mean
  FROM mobility_values
  GROUP BY ALL
), observed AS (
  SELECT * FROM means WHERE mean IS NOT NULL
), calendar AS (
  SELECT area, category, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM means
  GROUP BY area, category
), filled AS (
  SELECT
    c.*,
    b.date < a.date AS is_estimate,
    if(b.date = a.date, b.mean, (b.mean * (a.date - c.date) + a.mean * (c.date - b.date)) / (a.date - b.date)) AS line,
    if(abs(line) <= 1e-9, 0, line) AS value
  FROM calendar c
  ASOF LEFT JOIN observed b ON b.area = c.area AND b.category = c.category AND b.date <= c.date
  ASOF LEFT JOIN observed a ON a.area = c.area AND a.category = c.category AND a.date >= c.date
)
SELECT
  area[1] AS country_region, area[2] AS sub_region_1, area[3] AS sub_region_2, date,
  max(value) FILTER (category = 'retail_and_recreation') AS retail_and_recreation,
  max(value) FILTER (category = 'grocery_and_pharmacy') AS grocery_and_pharmacy,
  max(value) FILTER (category = 'parks') AS parks,
  max(value) FILTER (category = 'transit_stations') AS transit_stations,
  max(value) FILTER (category = 'workplaces') AS workplaces,
  max(value) FILTER (category = 'residential') AS residential,
  list_sort(coalesce(list(category) FILTER (is_estimate), [])) AS estimated
FROM filled
GROUP BY ALL
