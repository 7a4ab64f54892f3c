"""DuckDB reference queries for the label jobs."""

from monthwise.plans.common_sql import (
    ALL_TARGETS,
    LABELS,
    MERGED_LABELS,
    TARGETS,
    LABEL_EXPRESSIONS,
    TARGET_TRIPLES,
    age,
    render_each,
    merged,
    month_ends,
    next_month_end,
)

_LABEL_FLAGS = f"""(
    SELECT client_id, mon, {", ".join(f"{expr} AS {name}" for name, expr in LABEL_EXPRESSIONS.items())} FROM {MERGED_LABELS}
)"""
_MONTHLY_TOTALS = f"""(
    SELECT mon, count(*) AS labelled_clients, {render_each("sum(#)::BIGINT AS sum_#", LABEL_EXPRESSIONS)} FROM {_LABEL_FLAGS} GROUP BY mon
)"""
_HISTORY_MONTHS = month_ends("2022-02", "2023-04")
_SPINE = f"(FROM (SELECT DISTINCT client_id FROM {ALL_TARGETS}), {_HISTORY_MONTHS})"
_CLASS_BALANCE_COLUMNS = """count(*) FILTER (bought = 1) AS positives, count(*) FILTER (bought = 0) AS negatives,
    100 * positives / nullif(negatives, 0) AS per_100_negatives"""


def _population_totals_query(lags: list[int]) -> str:
    lagged_sums = ", ".join(
        f"sum(if({age('mon')} = {lag}, sum_#, 0))::BIGINT" for lag in lags
    )
    return f"""(
        SELECT report_next_end, {render_each(f"[{lagged_sums}] AS agg_sum_#", LABEL_EXPRESSIONS)}
        FROM {_HISTORY_MONTHS} LEFT JOIN {_MONTHLY_TOTALS} ON true GROUP BY ALL
    )"""


COMPACT_TARGETS = f"SELECT client_id, mon::DATE AS mon, {render_each('#::TINYINT AS #')} FROM {ALL_TARGETS}"

DEDUP_TARGETS = f"""
SELECT client_id, mon::DATE AS mon, {render_each("max(#)::INT AS #")},
    count(*) AS source_rows, count(DISTINCT [{render_each("#")}]) > 1 AS conflicting
FROM {ALL_TARGETS} GROUP BY ALL
"""

LABEL_COMBINATION_FLAGS = f"""
SELECT *, {", ".join(f"({render_each('target_#', triple, ' + ')} = 2)::INT AS is_target_and_{triple}" for triple in TARGET_TRIPLES)}
FROM {_LABEL_FLAGS}
"""

PRIOR_PURCHASES = f"""
SELECT own.client_id, own.mon AS report_next_end,
    {render_each("coalesce(max(past.#), 0) AS prebuy_#", LABEL_EXPRESSIONS)},
    {render_each("coalesce(sum(past.#), 0)::BIGINT AS cnt_prebuy_#", LABEL_EXPRESSIONS)}
FROM {_LABEL_FLAGS} own LEFT JOIN {_LABEL_FLAGS} past ON past.client_id = own.client_id AND past.mon < own.mon
GROUP BY ALL
"""

ADD_SCORING_MONTH = f"""
SELECT client_id, mon AS report_next_end, {render_each("#")}, false AS is_scoring FROM {merged("test_targets")}
UNION ALL
SELECT client_id, {next_month_end("max(mon::DATE)")}, 0, 0, 0, 0, true FROM test_targets GROUP BY client_id
"""

MONTHLY_LABEL_TOTALS = f"""
SELECT *, lag(mon) OVER months AS next_mon, lead(mon) OVER months AS pre_mon, lead(mon, 2) OVER months AS prepre_mon
FROM {_MONTHLY_TOTALS} WINDOW months AS (ORDER BY mon)
"""

EVER_BOUGHT = f"SELECT client_id, {render_each('max(#) AS #', LABELS)} FROM {MERGED_LABELS} GROUP BY client_id"

CLASS_BALANCE = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{label}' AS label, {_CLASS_BALANCE_COLUMNS}
    FROM (SELECT {label} AS bought FROM {merged(f"{dataset}_targets")})"""
    for dataset in ("train", "test")
    for label in LABELS
)

SPLIT_CLASS_BALANCE = f"""
SELECT CASE WHEN client_id IN (SELECT client_id FROM holdout_keys WHERE holdout = 'test') THEN 'test'
        WHEN client_id IN (SELECT client_id FROM holdout_keys) THEN 'val' ELSE 'train' END AS split,
    label, {_CLASS_BALANCE_COLUMNS}
FROM {merged("train_targets")} UNPIVOT (bought FOR label IN ({render_each("#", LABELS)}))
GROUP BY 1, 2
"""

_TRAILING_SUMS = ", ".join(
    f"sum(if({age('mon')} <= {k}, #, 0))::BIGINT" for k in range(1, 7)
)

PURCHASE_HISTORY_FEATURES = f"""
WITH history AS (
    SELECT spine.*, past.* EXCLUDE (client_id), {render_each("#", joiner=" + ")} AS all_target
    FROM {_SPINE} spine LEFT JOIN {MERGED_LABELS} past
        ON past.client_id = spine.client_id AND mon >= DATE '2022-01-01' AND mon < report_next_end
), own AS (
    SELECT client_id, report_next_end,
        {render_each('''coalesce(report_next_end - min(mon) FILTER (# = 1), 0)::INT AS days_first_buy_#,
            coalesce(report_next_end - max(mon) FILTER (# = 1), 0)::INT AS days_last_buy_#''', LABELS)},
        {render_each("coalesce(sum(#), 0)::BIGINT AS sum_#_by_all_period", [*TARGETS, "all_target"])},
        {render_each("coalesce(sum(#) / nullif(sum(all_target), 0), 0) AS prc_#by_all_trgs")},
        {render_each('''coalesce(sum(#), 0) / ((last_day(report_next_end - INTERVAL 1 MONTH) - DATE '2022-01-01') / 30)
            AS mean_#_by_per_mon''', ["all_target", *TARGETS])},
        {render_each(f"[{_TRAILING_SUMS}] AS sum_#_by_k_mon")}
    FROM history GROUP BY client_id, report_next_end
), gaps AS (
    SELECT client_id, report_next_end,
        coalesce(mon - lag(mon) OVER (PARTITION BY client_id, report_next_end ORDER BY mon), 0)::INT AS gap
    FROM history WHERE target_1 = 0
), idle AS (
    SELECT client_id, report_next_end, {render_each("#(gap) AS #_gap", ["max", "min", "avg", "median"])} FROM gaps GROUP BY ALL
)
SELECT own.*, {render_each("coalesce(#_gap, 0) AS #_period_noactive_target", ["max", "min", "avg", "median"])},
    {render_each("agg_sum_#", LABEL_EXPRESSIONS)}
FROM own LEFT JOIN idle USING (client_id, report_next_end) JOIN {_population_totals_query([1, 2])} USING (report_next_end)
"""

POPULATION_LOOKAHEAD_FEATURES = f"SELECT * FROM {_SPINE} JOIN {_population_totals_query([1, 0, -1])} USING (report_next_end)"

HISTORY_BASELINE_AUC = f"""
WITH scored AS (
    SELECT label, mon, bought, sum(bought) OVER (PARTITION BY client_id, label ORDER BY mon) - bought AS score
    FROM {MERGED_LABELS} UNPIVOT (bought FOR label IN ({render_each("#", LABELS)}))
), pairs AS (
    SELECT label, mon, avg((sign(buyer.score - other.score) + 1) / 2) AS auc
    FROM scored buyer JOIN scored other USING (label, mon) WHERE buyer.bought = 1 AND other.bought = 0 GROUP BY ALL
)
SELECT label, mon, count(*) FILTER (bought = 1) AS positives, count(*) FILTER (bought = 0) AS negatives, auc
FROM scored LEFT JOIN pairs USING (label, mon) GROUP BY ALL
"""
