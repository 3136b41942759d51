SELECT band, count(location) AS n_locations
FROM (
  VALUES ('small', -1e19, 100), ('medium', 100, 1e4), ('large', 1e4, 1e6), ('huge', 1e6, 1e19)
) bands(band, low, high)
LEFT JOIN locations_by_latest_total ON total_cases >= low AND total_cases < high
GROUP BY band
