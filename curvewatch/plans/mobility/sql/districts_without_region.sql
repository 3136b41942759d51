SELECT country_region, sub_region_2 FROM mobility_areas WHERE sub_region_1 IS NULL AND sub_region_2 IS NOT NULL
