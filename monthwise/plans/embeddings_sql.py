"""DuckDB reference queries for the embedding jobs."""

from monthwise.plans.common_sql import (
    LABELS,
    MERGED_LABELS,
    VALID_DIALOGS,
    cosine_similarity,
    render_each,
    mean_vectors,
    merged,
    next_month_end,
    parse_date,
    usable,
)
from monthwise.plans.dialogs_sql import VECTOR_STATS

_STATS = {**VECTOR_STATS, "median": "median"}
_SEQUENCES = f"""sequences AS MATERIALIZED (
    SELECT client_id, {parse_date("report_next_end")} AS report_next_end, emb_kind, side_code, side_score,
        if({usable("emb_trx", 256)}, emb_trx::DOUBLE[], NULL) AS v
    FROM seq_embeddings
)"""
_VALID_SEQUENCES = "(FROM sequences WHERE v IS NOT NULL AND report_next_end = last_day(report_next_end))"


def _centroid_ctes(table: str) -> str:
    """Build CTEs for the ``labelled`` rows of ``table`` with a non-null vector and their per-class ``centroids``."""
    class_vectors = f"""(
        SELECT emb_kind, label, if(bought = 1, 'good', 'bad') AS outcome, v
        FROM labelled UNPIVOT (bought FOR label IN ({render_each("#", LABELS)}))
    )"""
    return f"""
    labelled AS (FROM {table} JOIN {MERGED_LABELS} USING (client_id) WHERE mon = report_next_end AND v IS NOT NULL),
    centroids AS MATERIALIZED {mean_vectors(class_vectors, "emb_kind, label, outcome")}
    """


def _centroid_features(table: str, passthrough_columns: str) -> str:
    similarity_exprs = ", ".join(
        f"max(score) FILTER (label = '{label}' AND outcome = '{outcome}') AS cos_sim_{label}_{outcome}"
        for label in LABELS
        for outcome in ("good", "bad")
    )
    summary_exprs = ", ".join(
        f"list_aggregate([{render_each(f'cos_sim_#_{outcome}', LABELS)}], '{_STATS[stat]}') AS {stat}_{outcome}_cossim"
        for outcome in ("bad", "good")
        for stat in ("mean", "max", "min", "sum")
    )
    return f"""
    SELECT *, abs(cos_sim_is_target_bad - cos_sim_is_target_good) AS dist_bad_good,
        cos_sim_is_target_bad - cos_sim_is_target_good AS diff_bad_good,
        cos_sim_is_target_bad / nullif(cos_sim_is_target_good + 1e-6, 0) AS rel_bad_good, {summary_exprs}
    FROM (
        SELECT {passthrough_columns}, {similarity_exprs}
        FROM (
            SELECT id, {passthrough_columns}, label, outcome, {cosine_similarity("v", "mean")} AS score
            FROM (SELECT *, row_number() OVER () AS id FROM {table}) LEFT JOIN centroids USING (emb_kind)
        )
        GROUP BY id, {passthrough_columns}
    )
    """


_FULL_VECTOR_STATS = ", ".join(
    f"list_aggregate(v, '{function}') AS {stat}_embedding"
    for stat, function in _STATS.items()
)
_CHUNK_STATS = ", ".join(
    f"list_transform(parts, lambda part: list_aggregate(part, '{function}')) AS {stat}_part_emb"
    for stat, function in _STATS.items()
)

SEQUENCE_EMBEDDING_FEATURES = f"""
WITH {_SEQUENCES}
SELECT client_id, report_next_end, emb_kind, {_FULL_VECTOR_STATS}, {_CHUNK_STATS}
FROM (SELECT *, if(v IS NULL, NULL, [{render_each("v[# + 1:# + 16]", range(0, 256, 16))}]) AS parts FROM sequences)
WHERE emb_kind IN ('trx', 'geo') AND report_next_end = last_day(report_next_end)
    AND report_next_end BETWEEN DATE '2022-02-28' AND DATE '2023-02-28'
"""

SEQUENCE_CENTROID_FEATURES = f"""
WITH {_SEQUENCES}, {_centroid_ctes("(FROM sequences WHERE emb_kind IN ('trx', 'geo'))")}
{_centroid_features("labelled", "client_id, report_next_end, emb_kind, side_code, side_score")}
"""

DIALOG_CENTROID_FEATURES = f"""
WITH {VALID_DIALOGS},
dated AS (SELECT *, {next_month_end("event_time")} AS report_next_end, 'dialog' AS emb_kind FROM usable),
{_centroid_ctes("dated")}
{_centroid_features("labelled", "client_id, report_next_end, event_time")}
"""

UNLABELLED_CENTROID_FEATURES = f"""
WITH {_SEQUENCES}, {_centroid_ctes("sequences")},
unlabelled AS (FROM {_VALID_SEQUENCES} ANTI JOIN labelled USING (client_id, report_next_end))
{_centroid_features("unlabelled", "client_id, report_next_end, emb_kind")}
"""

EMBEDDING_SIDE_FEATURES = f"""
WITH {_SEQUENCES}
SELECT client_id, report_next_end, side_code AS dial_emb__side_code, side_score AS dial_emb__side_score
FROM sequences JOIN {MERGED_LABELS} USING (client_id) WHERE mon = report_next_end AND emb_kind = 'dial'
"""

CLASS_CENTROIDS = f"""
WITH {_SEQUENCES}, {_centroid_ctes("sequences")}
SELECT emb_kind, label, outcome, generate_subscripts(mean, 1)::INT AS dim, unnest(mean) AS mean_value, members
FROM centroids
"""

_PRIOR_TRAINING_ROWS = f"""(
    SELECT emb_kind, days.report_next_end, is_target, v
    FROM (SELECT DISTINCT report_next_end FROM {_VALID_SEQUENCES}) days
    JOIN fitting ON fitting.report_next_end < days.report_next_end
)"""

LEAK_FREE_CENTROID_FEATURES = f"""
WITH {_SEQUENCES}, fitting AS (
    FROM {_VALID_SEQUENCES} JOIN {merged("train_targets")} USING (client_id) ANTI JOIN holdout_keys USING (client_id)
    WHERE mon = report_next_end
), centroids AS MATERIALIZED {mean_vectors(_PRIOR_TRAINING_ROWS, "emb_kind, report_next_end, is_target")}
SELECT client_id, report_next_end, emb_kind, coalesce(good.members, 0) AS good_rows,
    coalesce(bad.members, 0) AS bad_rows, {cosine_similarity("v", "good.mean")} AS cos_good, {cosine_similarity("v", "bad.mean")} AS cos_bad,
    cos_bad - cos_good AS diff_bad_good
FROM {_VALID_SEQUENCES}
LEFT JOIN (FROM centroids WHERE is_target = 1) good USING (emb_kind, report_next_end)
LEFT JOIN (FROM centroids WHERE is_target = 0) bad USING (emb_kind, report_next_end)
"""
