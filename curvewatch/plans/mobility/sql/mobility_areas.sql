SELECT DISTINCT country_region, sub_region_1, sub_region_2 FROM clean_mobility
