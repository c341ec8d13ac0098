"""Brute-force DuckDB reference queries for testing some of the reports in `queries` on small tables."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_BLANK_SEPARATED_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(table: str, key: str) -> str:
    """Build SQL that generates all n-grams of size `width` from each row's `words` array."""
    return f"""
    SELECT {key}, width, first_word, string_agg(word, ' ') OVER run AS passage
    FROM (SELECT {key}, width, unnest(words) AS word, generate_subscripts(words, 1) AS first_word FROM {table})
    WINDOW run AS (PARTITION BY {key}, width ORDER BY first_word ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER run = width"""


CONTAMINATION_REPORT_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (SELECT item_id, width, passage FROM ({_ngrams_sql("items", "item_id")})),
places AS ({_ngrams_sql("texts, (SELECT DISTINCT width FROM windows)", "doc_id")}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(first_word, first_word + width)) AS word
    FROM places JOIN windows USING (width, passage)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_BLANK_SEPARATED_WORDS} AS words, least(len(words), 5) AS width FROM documents),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, passage AS shingle FROM ({_ngrams_sql("texts", "doc_id")})),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
uses AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM uses a JOIN uses b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other),
roots AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept FROM sizes JOIN roots USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id)::INTEGER AS rank
FROM vectors query JOIN vectors other ON query.vec_id != other.vec_id
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts),
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)),
steps AS (
    SELECT part, filter_order, step::INTEGER AS step, filter_order[step] AS letter, failed, quality, toxic,
        contains(failed, letter) AS fails, translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM verdicts LEFT JOIN labels USING (doc_id), orders, range(1, 6) numbers(step)
    WHERE length(filter_order) = 5)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (fails AND NOT is_gone) AS removed,
    count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
GROUP BY part, filter_order, step, letter
"""
