"""DuckDB reference queries for the dialog jobs."""

from monthwise.plans.common_sql import (
    MERGED_LABELS,
    VALID_DIALOGS,
    age,
    cosine_similarity,
    render_each,
    mean_vectors,
    next_month_end,
    requests_for,
)

# DuckDB aggregate function for each per-vector statistic.
VECTOR_STATS = {
    "min": "min",
    "max": "max",
    "sum": "sum",
    "std": "stddev_pop",
    "mean": "avg",
}
_AGGREGATES = {"min": "min", "max": "max", "mean": "avg", "sum": "sum"}


def prototypes_query(topics: str = "dialog_topics") -> str:
    """Build a subquery of each ``prototype`` with its ``topic``, position in that topic (``place``) and vector ``p``."""
    examples = f"""(
        SELECT 'positive_emb' AS prototype, 1 AS slot, pos_emb::DOUBLE[] AS v FROM {topics}
        UNION ALL SELECT 'negative_emb', 2, neg_emb::DOUBLE[] FROM {topics}
    )"""
    return f"""(
        SELECT 'pos_' || topic || '_emb' AS prototype, topic, 1 AS place, pos_emb::DOUBLE[] AS p FROM {topics}
        UNION ALL SELECT 'neg_' || topic || '_emb', topic, 2, neg_emb FROM {topics}
        UNION ALL SELECT 'posneg_' || topic || '_emb', topic, 3, posneg_emb FROM {topics}
        UNION ALL SELECT 'posneg_mean_' || topic || '_emb', topic, 4,
            list_transform(list_zip(pos_emb, neg_emb), lambda pair: (pair[1]::DOUBLE + pair[2]) / 2) FROM {topics}
        UNION ALL SELECT prototype, NULL, slot, mean FROM {mean_vectors(examples, "prototype, slot")}
    )"""


def _aggregate_windows(table: str, group_keys: str, agg_template: str) -> str:
    """Aggregate ``table`` over each request's half-year and month. ``#`` in ``agg_template`` is the window prefix."""
    half_year_query, month_query = (f"""(
            SELECT {group_keys}, {agg_template.replace("#", prefix)} FROM {requests_for("dialogs")} JOIN {table} USING (client_id)
            WHERE {age("event_time")} BETWEEN 1 AND {lookback_months} GROUP BY ALL
        )""" for prefix, lookback_months in (("ftime_dlg", 6), ("dlg", 1)))
    return (
        f"SELECT * FROM {half_year_query} LEFT JOIN {month_query} USING ({group_keys})"
    )


def _text_embeddings_query(table: str) -> str:
    """Build a subquery of each distinct ``text`` with its ``embedding`` from the stub encoder."""
    return f"""(
        WITH texts AS (SELECT row_number() OVER (ORDER BY text) AS id, text FROM (SELECT DISTINCT text FROM {table})),
        letters AS (
            SELECT id, unicode(letter) % 768 AS slot, count(*) AS uses
            FROM (SELECT id, unnest(string_split(text, '')) AS letter FROM texts WHERE text != '') GROUP BY ALL
        ), counts AS (
            SELECT id, list(coalesce(uses, 0) ORDER BY slot) AS uses, coalesce(sqrt(sum(uses * uses)), 1) AS length
            FROM (SELECT id, unnest(range(768)) AS slot FROM texts) LEFT JOIN letters USING (id, slot) GROUP BY id
        )
        SELECT text, list_transform(uses, lambda n: n / length) AS embedding FROM texts JOIN counts USING (id)
    )"""


_SCORE_STATS = """sum(score) AS #_sum, avg(score) AS #_mean, min(score) AS #_min, max(score) AS #_max,
    coalesce(stddev_samp(score), 0) AS #_std"""

DIALOG_TOPIC_FEATURES = f"""
WITH {VALID_DIALOGS},
scored AS (SELECT client_id, event_time, prototype, {cosine_similarity("v", "p")} AS score FROM usable, {prototypes_query()})
{_aggregate_windows("scored", "client_id, report_next_end, prototype", _SCORE_STATS)}
"""

_CHUNK_VALUES = ", ".join(
    f"list_aggregate(v[{64 * chunk - 63}:{64 * chunk}], '{function}') AS {stat}_{chunk}"
    for stat, function in VECTOR_STATS.items()
    for chunk in range(1, 13)
)
_CHUNK_ARRAYS = ", ".join(
    f"[{render_each(f'{function}({stat}_#)', range(1, 13))}] AS #_{aggregate}__{stat}_part_emb"
    for aggregate, function in _AGGREGATES.items()
    for stat in VECTOR_STATS
)

DIALOG_CHUNK_FEATURES = f"""
WITH {VALID_DIALOGS}, chunks AS (SELECT client_id, event_time, {_CHUNK_VALUES} FROM usable)
{_aggregate_windows("chunks", "client_id, report_next_end", _CHUNK_ARRAYS)}
"""

DIALOG_TOPIC_SCORES = f"""
WITH {VALID_DIALOGS}
SELECT client_id, event_time, list({cosine_similarity("v", "p")} ORDER BY topic NULLS LAST, place) AS scores
FROM (SELECT *, row_number() OVER () AS dialog FROM usable), {prototypes_query()} GROUP BY dialog, client_id, event_time
"""

_QUERY_SCORES = f"""{VALID_DIALOGS}, scored AS (
    SELECT dialog, client_id, event_time, query_id, list_dot_product(v, v) = 0 AS is_zero,
        {cosine_similarity("v", "embedding::DOUBLE[]")} AS similarity
    FROM (SELECT *, row_number() OVER () AS dialog FROM usable), search_queries
)"""

DIALOG_SIMILARITY_SEARCH = f"""
WITH {_QUERY_SCORES}
SELECT query_id, side, client_id, event_time, similarity
FROM scored, (VALUES ('nearest', -1), ('farthest', 1)) AS sides(side, direction)
WHERE NOT is_zero
QUALIFY row_number() OVER (
    PARTITION BY query_id, side ORDER BY direction * similarity, client_id, event_time NULLS LAST
) = 1
"""

DIALOG_EXTREME_QUERIES = f"""
WITH {_QUERY_SCORES}
SELECT client_id, event_time,
    first(query_id ORDER BY similarity, query_id) AS farthest_query_id, min(similarity) AS min_similarity,
    first(query_id ORDER BY similarity DESC, query_id) AS nearest_query_id, max(similarity) AS max_similarity
FROM scored GROUP BY dialog, client_id, event_time
"""

DIALOG_MEAN_GAP = f"""
SELECT client_id, report_next_end, count(*) AS dialog_count, avg(gap) / 1e6 AS mean_time_between_events
FROM (
    SELECT client_id, {next_month_end("event_time")} AS report_next_end, epoch_us(event_time)
        - lag(epoch_us(event_time)) OVER (PARTITION BY client_id, last_day(event_time) ORDER BY event_time) AS gap
    FROM dialogs WHERE event_time IS NOT NULL
)
GROUP BY ALL
"""

TOPIC_PURCHASE_RATES = f"""
WITH {VALID_DIALOGS}, followed AS (
    SELECT DISTINCT client_id, {next_month_end("event_time")} AS mon,
        first(topic ORDER BY {cosine_similarity("v", "posneg_emb::DOUBLE[]")} DESC, topic) AS topic
    FROM (SELECT *, row_number() OVER () AS dialog FROM usable WHERE list_dot_product(v, v) > 0), dialog_topics
    GROUP BY dialog, client_id, event_time
), outcomes AS (
    FROM {MERGED_LABELS} UNPIVOT (bought FOR label IN ({render_each("#")}))
), overall AS (
    SELECT label, avg(bought) AS usual FROM outcomes SEMI JOIN followed USING (client_id, mon) GROUP BY label
)
SELECT topic, label, count(bought) AS client_months, count(*) FILTER (bought = 1) AS buyers,
    avg(bought) AS purchase_rate, avg(bought) / nullif(max(usual), 0) AS lift
FROM (SELECT topic, unnest([{render_each("'#'")}]) AS label FROM dialog_topics)
LEFT JOIN (FROM followed JOIN outcomes USING (client_id, mon)) USING (topic, label)
LEFT JOIN overall USING (label)
GROUP BY ALL
"""

ENCODE_TEXTS = f"""
SELECT conv_id, turn, embedding::FLOAT[] AS embedding
FROM conversations LEFT JOIN {_text_embeddings_query("conversations")} USING (text)
"""

_EXAMPLE_TEXTS = "(SELECT unnest([positive_text, negative_text, positive_text || negative_text]) AS text FROM dialog_topics)"

TOPIC_PROTOTYPES = f"""
WITH vectors AS {_text_embeddings_query(_EXAMPLE_TEXTS)}, encoded AS (
    SELECT topic, pos.embedding AS pos_emb, neg.embedding AS neg_emb, posneg.embedding AS posneg_emb
    FROM dialog_topics
    JOIN vectors pos ON pos.text = positive_text
    JOIN vectors neg ON neg.text = negative_text
    JOIN vectors posneg ON posneg.text = positive_text || negative_text
)
SELECT prototype, topic, p AS embedding FROM {prototypes_query("encoded")}
"""
