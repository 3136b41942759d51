WITH marked AS (
  SELECT *, count(*) FILTER (coalesce(new_cases, 1) <> 0) OVER (PARTITION BY location ORDER BY date) AS n_breaks
  FROM current_case_documents
), enriched AS (
  SELECT
    *,
    count(*) FILTER (new_cases = 0) OVER (PARTITION BY location, n_breaks ORDER BY date) AS streak,
    (SELECT sum(o.new_cases) FROM marked o WHERE o.location = m.location AND o.date - m.date BETWEEN 1 AND 7) AS ahead
  FROM marked m
)
SELECT location, max(streak)::INT AS longest_streak, coalesce(bool_or(streak > 14 AND ahead > 50), false) AS second_wave
FROM enriched
WHERE total_cases >= 50 AND streak >= 14
GROUP BY location
