SELECT date, count(*) AS n_active
FROM notice_days JOIN european_countries USING (country)
WHERE measure = 'MasksMandatory'
GROUP BY date
QUALIFY rank() OVER (ORDER BY n_active DESC) = 1
