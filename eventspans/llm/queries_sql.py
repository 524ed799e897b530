"""DuckDB reference SQL for the exact corpus queries. These are brute-force comparisons, suited to small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"


def _word_ngrams_sql(texts: str, length: int) -> str:
    """Build SQL for the n-gram (`run`) of up to `length` words at each position (`place`) in `texts.words`."""
    return f"""
        SELECT * EXCLUDE (word),
            list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS run
        FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {texts})
    """


BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id AS id, {_BARE_WORDS} AS words FROM documents),
items AS (SELECT row_number() OVER () AS id, item_id::VARCHAR AS item_id, {_BARE_WORDS} AS words FROM benchmark),
passages AS (SELECT DISTINCT item_id, run FROM ({_word_ngrams_sql("items", 13)}) WHERE place = 1 OR len(run) = 13),
offered AS (
    SELECT id, place, run[:size] AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(run)) FROM passages)) AS size FROM ({_word_ngrams_sql("docs", 13)}))
),
hits AS (SELECT id, item_id, unnest(range(place, place + len(run))) AS hit FROM offered JOIN passages USING (run)),
totals AS (
    SELECT id, count(DISTINCT hit) AS hit_words, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id AS id, {_SPACED_WORDS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, array_to_string(run, ' ') AS shingle FROM ({_word_ngrams_sql("docs", 4)}) WHERE place = 1 OR len(run) = 4
),
sizes AS (SELECT id, count(*) AS size FROM shingles GROUP BY id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.id AS a, y.id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.id = a JOIN sizes y ON y.id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
),
reached AS (
    SELECT doc_id AS id, doc_id AS other FROM documents
    UNION
    SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (id) GROUP BY id, size
"""
