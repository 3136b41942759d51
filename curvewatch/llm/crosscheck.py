"""Simple, unoptimised DuckDB reference queries for cross-checking the jobs in ``queries``."""

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
  SELECT
    row_number() OVER () AS number,
    page_id,
    regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS authority,
    translate(authority, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
)
SELECT page_id, l.host, l.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located l LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
"""

# All columns of ``language_model_scores`` except the n-gram model score.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
  SELECT
    doc_id,
    doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out,
    unnest(list_append(regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), '')) AS token
  FROM documents
), counts AS (
  SELECT token, count(*) FILTER (NOT held_out) AS c FROM tokens GROUP BY token
), totals AS (
  SELECT sum(c)::BIGINT AS n, count(*) FILTER (c > 0) AS v FROM counts
)
SELECT
  doc_id, held_out,
  count(*) AS n_tokens,
  count(*) FILTER (c > 0) AS n_known,
  (SELECT n FROM totals) AS train_tokens,
  sum(log10((c + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

RULE_VERDICTS_SQL = r"""
WITH split AS (
  SELECT
    doc_id,
    coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), placed AS (
  SELECT
    doc_id, place,
    word = lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS stutters,
    list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), covered AS (
  SELECT doc_id, stutters, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS is_repeat
  FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, passage) > 1 AS repeats FROM placed)
), repetition AS (
  SELECT doc_id, count(*) FILTER (is_repeat) AS n_covered, count(*) FILTER (stutters) AS n_stutters
  FROM covered
  GROUP BY doc_id
)
SELECT
  doc_id,
  len(words) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(n_covered, 0) AS n_repeat_words,
  n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
  NOT base_failed
    AND 2 * n_dup_lines <= len(lines)
    AND 10 * n_stutters <= 3 * n_words
    AND 4 * n_symbols <= n_words
    AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
    AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN repetition USING (doc_id)
"""
