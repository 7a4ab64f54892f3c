"""DuckDB reference SQL that reproduces the results of ``queries``, where they can be expressed in plain SQL."""

_WORDS_SQL = r"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
), [])"""

# Equivalent to ``benchmark_contamination``, excluding proximity matches.
EXACT_BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, size, unnest([
        array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM items WHERE size > 0
),
runs AS (
    SELECT doc_id, size, unnest([
        {{'start': i, 'phrase': array_to_string(words[i:i + size - 1], ' ')}} FOR i IN range(1, len(words) - size + 2)
    ], recursive := true)
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (size, phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS names
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(names), 0) AS n_items,
    sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""

# The ``license_mentions`` columns that count the three most common license names.
BASE_LICENSE_MENTIONS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, [
        {{'start': i - 1, 'label': CASE
            WHEN words[i:i + 1] = ['mit', 'license'] THEN 'mit'
            WHEN words[i:i + 1] = ['apache', 'license'] THEN 'apache'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
        END}} FOR i IN range(1, len(words) + 1)
    ] AS marks, [mark FOR mark IN marks IF mark.label IS NOT NULL] AS found
    FROM docs
)
SELECT doc_id, n_words, len(found) AS n_base, found[1].start AS first_word, found[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([mark.label FOR mark IN found])), ','), '') AS base_labels
FROM places
"""

# The size and target columns of ``source_mix``. The final word budget per unit of weight is the maximum, over all sets
# of exhausted sources, of the budget left for the remaining sources.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
