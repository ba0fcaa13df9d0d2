"""DuckDB reference implementations of the corpus queries expressible in SQL. Not built to scale."""

# Bytes are represented as pairs of hex digits, because DuckDB slices strings by character.
SUFFIX_ARRAY_DEDUP_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes
    FROM documents
),
pages AS (
    SELECT doc_id, page, substr(digits, 2 * page + 1, 2 * (256 + 99)) AS digits
    FROM (SELECT doc_id, digits, unnest(range(0, n_bytes, 256)) AS page FROM texts)
),
suffixes AS (
    SELECT doc_id, page + step AS place, substr(digits, 2 * step + 1, 200) AS head
    FROM (SELECT *, unnest(range(least(256, length(digits) // 2))) AS step FROM pages)
),
judged AS (
    SELECT doc_id, place, head[:2] AS byte,
        length(head) = 200
            AND row_number() OVER (PARTITION BY head ORDER BY doc_id, place) > 1 AS repeats
    FROM suffixes
),
covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS removed
    FROM judged
),
marked AS (
    SELECT *,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, n_bytes
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark
),
item_windows AS (
    SELECT item_id, size, words[start : start + size - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
),
onward AS (
    SELECT doc_id, place,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM onward JOIN item_windows ON words[1] = phrase[1] AND words[:size] = phrase
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

COMMON_LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM lines
),
judged AS (
    SELECT *,
        length(key) >= 40 AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 5
            AND doc_id < max(doc_id) OVER (PARTITION BY key) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
