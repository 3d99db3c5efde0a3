"""The corpus queries that plain SQL can state, for DuckDB on one machine. The tests compare the two."""

from wagemill.llm.documents import WORD_PATTERN
from wagemill.llm.queries import URL_RULES
from wagemill.llm.url_filter import SOFT_TERMS, STRICT_TERMS

_RULES_SQL = ", ".join(str(tuple(rule)) for rule in URL_RULES)
_SOFT_TERMS_SQL = ", ".join(map(str, SOFT_TERMS.items()))

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\p{{L}}+') AS words
    FROM pages
), counted AS (
    SELECT *,
           (SELECT max_by({{'rule': r.host || r.path, 'verdict': r.verdict}}, length(r.host || r.path))
            FROM (VALUES {_RULES_SQL}) r(verdict, host, path)
            WHERE ends_with('.' || parts.host, '.' || r.host) AND starts_with(parts.path, r.path)) AS longest,
           len(list_filter(words, lambda word: word IN {STRICT_TERMS})) AS n_strict_hits
    FROM parts, LATERAL (
        SELECT count(*) AS n_soft_terms, coalesce(sum(weight), 0)::DOUBLE AS soft_weight
        FROM (VALUES {_SOFT_TERMS_SQL}) s(term, weight) WHERE list_contains(words, term)
    )
)
SELECT page_id, host, path, longest.rule AS rule,
       coalesce(longest.verdict, if(n_strict_hits > 0 OR n_soft_terms >= 2 AND soft_weight >= 2, 'block', 'allow'))
           AS verdict,
       n_strict_hits, n_soft_terms, soft_weight
FROM counted
"""

WORDS_IN_REPEATED_PASSAGES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(place + 12 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
