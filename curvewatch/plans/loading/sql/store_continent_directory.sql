SELECT DISTINCT location AS country, continent FROM clean_cases WHERE continent IS NOT NULL
