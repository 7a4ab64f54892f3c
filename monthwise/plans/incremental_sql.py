"""DuckDB reference queries for the incremental tables after all deliveries are applied."""

from monthwise.plans.common_sql import (
    MERGED_LABELS,
    VALID_DIALOGS,
    age,
    render_each,
    merged,
    next_month_end,
)

UPSERT_TARGETS = f"""
SELECT client_id, mon, {render_each("coalesce(delivered.#, known.#) AS #")},
    CASE WHEN delivered.target_1 IS NULL THEN 'untouched' WHEN known.target_1 IS NULL THEN 'inserted'
        WHEN {render_each("delivered.# = known.#", joiner=" AND ")} THEN 'confirmed' ELSE 'updated' END AS outcome
FROM {merged("train_targets")} known FULL JOIN {merged("test_targets")} delivered USING (client_id, mon)
"""

APPEND_HISTORY_MONTH = f"""
WITH labels AS {MERGED_LABELS}, calendar AS (
    SELECT last_day(unnest(generate_series(min(mon) + 1, max(mon) + 1, INTERVAL 1 MONTH))) AS report_next_end
    FROM labels
)
SELECT client_id, report_next_end, {render_each("sum(#)::BIGINT AS sum_#_by_all_period")},
    {render_each(f"coalesce(sum(#) FILTER ({age('mon')} <= 3), 0)::BIGINT AS sum_#_by_3_mon")},
    {render_each("coalesce(report_next_end - max(mon) FILTER (# = 1), 0)::INT AS days_last_buy_#")}
FROM calendar JOIN labels ON mon < report_next_end GROUP BY client_id, report_next_end
"""

BACKFILL_DIALOG_MONTHS = f"""
WITH {VALID_DIALOGS}, elements AS (
    SELECT client_id, report_next_end, place, count(*) AS members, sum(x) AS total, var_pop(x) AS variance
    FROM (
        SELECT client_id, {next_month_end("event_time")} AS report_next_end,
            unnest(v) AS x, generate_subscripts(v, 1) AS place
        FROM usable WHERE event_time IS NOT NULL
    )
    GROUP BY ALL
)
SELECT client_id, report_next_end, max(members) AS dialog_count, sum(total) AS sum_embedding,
    avg(variance) AS embedding_variance
FROM elements GROUP BY ALL
"""
