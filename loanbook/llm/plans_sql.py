"""The results of the corpus plans in plain DuckDB SQL, where SQL can state them.

They give no thought to scale, and exist so that the tests can compare the two.
"""

from loanbook.llm.expressions import ALPHANUMERIC_WORD

_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SPACE = r"\x20\x09-\x0D"

COMMON_LINES = f"""
WITH lines AS (
    SELECT doc_id,
           unnest(string_split({_TEXT}, chr(10))) AS line,
           generate_subscripts(string_split({_TEXT}, chr(10)), 1) AS position,
           regexp_replace(
               unnest(string_split({_LOWERED}, chr(10))), '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g'
           ) AS key
    FROM documents
), judged AS (
    SELECT *,
           length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
               AND doc_id < max(doc_id) OVER same AS dropped
    FROM lines WINDOW same AS (PARTITION BY key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '{ALPHANUMERIC_WORD}') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERED}, '{ALPHANUMERIC_WORD}') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), wanted AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS passage
    FROM items WHERE width > 0
), offered AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS first, unnest([
        array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)
    ]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM wanted) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
    FROM offered JOIN wanted USING (passage)
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 4], ' ')
        FOR i IN range(least(len(words), greatest(len(words) - 3, 1)))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^{_SPACE}]+') AS words FROM documents)
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS here FROM sets
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id,
       any_value(len(shingles)) AS n_shingles,
       min(here) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""
