"""DuckDB reference queries for the audit jobs."""

from monthwise.plans.common_sql import (
    ALL_TARGETS,
    FEATURE_MONTHS,
    LABELS,
    MERGED_LABELS,
    NORMALIZED_PAYMENTS,
    REQUESTS,
    TARGETS,
    age,
    render_each,
    next_month_end,
    parse_date,
    usable,
)

_EVENT_TABLES = {"trx": "trx_events", "geo": "geo_events", "dlg": "dialogs"}
_TABLES = {
    "geo": "geo_events",
    "trx": "trx_events",
    "dialog": "dialogs",
    "train": "train_targets",
    "test": "test_targets",
    "scoring": "scoring_clients",
}
_ALL_CLIENTS = (
    f"({render_each('SELECT client_id FROM #', _TABLES.values(), ' UNION ')})"
)
_SOURCES = {**_EVENT_TABLES, "trg": ALL_TARGETS}


def _union_tagged(tables: dict[str, str], columns: str) -> str:
    queries = (
        f"SELECT '{name}' AS source, {columns} FROM {table}"
        for name, table in tables.items()
    )
    return f"({' UNION ALL '.join(queries)})"


def _client_in(table: str) -> str:
    return f"(client_id IN (SELECT client_id FROM {table}))"


def _vector_validation_cases(vector: str, dim: int) -> str:
    return f"""WHEN coalesce(len({vector}), 0) = 0 THEN 'no_vector' WHEN len({vector}) != {dim} THEN 'wrong_length'
        WHEN NOT {usable(vector, dim)} THEN 'bad_element'"""


_ALL_EVENTS = _union_tagged(_EVENT_TABLES, "client_id, event_time")

CLIENT_UNIVERSE = f"""
SELECT client_id, {", ".join(f"{_client_in(table)} AS in_{name}" for name, table in _TABLES.items())} FROM {_ALL_CLIENTS}
"""

_CLIENT_SETS = {
    **{name.replace("scoring", "submit"): table for name, table in _TABLES.items()},
    "target": ALL_TARGETS,
    **{target: f"{ALL_TARGETS} WHERE {target} = 1" for target in TARGETS},
}

SOURCE_OVERLAP = f"""
WITH lists AS {_union_tagged(_CLIENT_SETS, "coalesce(list(DISTINCT client_id), []) AS clients")}
SELECT a.source AS left_set, b.source AS right_set, len(a.clients) AS left_size, len(b.clients) AS right_size,
    len(a.clients) + len(b.clients) - list_unique(a.clients || b.clients)::BIGINT AS shared
FROM lists a, lists b
"""

MISSING_CLIENT_LISTS = " UNION ALL ".join(
    f"SELECT '{name}' AS missing_from, client_id FROM {_ALL_CLIENTS} WHERE NOT {_client_in(table)}"
    for name, table in _SOURCES.items()
)

_COHORTS = "all not_geo not_trx not_dlg not_trg not_geo_trx not_geo_dlg not_dlg_trx not_geo_dlg_trx".split()

SOURCE_COVERAGE_AUDIT = f"""
WITH clients AS MATERIALIZED (
    SELECT {", ".join(f"{_client_in(table)} AS {name}" for name, table in _SOURCES.items())},
        {render_each(f"{_client_in(f'{MERGED_LABELS} WHERE # = 1')} AS #", LABELS)}, {_client_in("scoring_clients")} AS due
    FROM {_ALL_CLIENTS}
)
""" + " UNION ALL ".join(
    f"""SELECT '{cohort}' AS cohort, '{label}' AS label, count(*) AS cohort_size, count(*) FILTER ({label}) AS buyers,
        count(*) FILTER (NOT {label}) AS non_buyers, count(*) FILTER (due) AS to_score
    FROM clients WHERE true {render_each("AND NOT #", cohort.split("_")[1:], " ")}"""
    for cohort in _COHORTS
    for label in LABELS
)

REQUEST_COVERAGE_BY_MONTH = f"""
SELECT report_next_end, source, count(*) AS requested, count(*) FILTER (idle = 1) AS active_month,
    count(*) FILTER (idle > 1) AS active_earlier, count(*) FILTER (idle IS NULL) AS inactive
FROM (
    SELECT client_id, report_next_end, source,
        min({age("event_time")}) FILTER ({age("event_time")} BETWEEN 1 AND 6) AS idle
    FROM (SELECT *, unnest(['geo', 'trx', 'dlg']) AS source FROM {REQUESTS})
    LEFT JOIN {_ALL_EVENTS} USING (client_id, source)
    GROUP BY ALL
)
GROUP BY ALL
"""

SOURCE_VOLUME_BY_MONTH = f"""
WITH calendar AS (
    SELECT report_next_end, (report_next_end + 1 - INTERVAL 2 MONTH)::DATE AS report_start,
        last_day(report_start) AS report_end, (report_start - INTERVAL 5 MONTH)::DATE AS half_year_start,
        (report_end - INTERVAL 6 MONTH)::DATE - 1 AS legacy_half_year_start
    FROM {FEATURE_MONTHS}
)
SELECT calendar.*, {render_each('''count(*) FILTER (source = '#') AS #_rows,
    count(DISTINCT client_id) FILTER (source = '#') AS #_clients''', _EVENT_TABLES)}
FROM calendar LEFT JOIN {_ALL_EVENTS} ON last_day(event_time) = report_end GROUP BY ALL
"""

MONTH_KEY_DRIFT = f"""
SELECT report_next_end, count(*) AS dialog_count, count(own.mon) AS labelled,
    count(*) FILTER (legacy_key != report_next_end) AS legacy_misdated, count(old.mon) AS legacy_labelled
FROM (
    SELECT client_id, {next_month_end("event_time")} AS report_next_end,
        (last_day(event_time + INTERVAL 1 DAY) + INTERVAL 1 MONTH)::DATE AS legacy_key
    FROM dialogs WHERE event_time IS NOT NULL
) keyed
LEFT JOIN {MERGED_LABELS} own ON own.client_id = keyed.client_id AND own.mon = report_next_end
LEFT JOIN {MERGED_LABELS} old ON old.client_id = keyed.client_id AND old.mon = legacy_key
GROUP BY ALL
"""

_DATE_COLUMN_BY_TABLE = {
    **dict.fromkeys(_EVENT_TABLES.values(), "event_time"),
    "train_targets": "mon",
    "test_targets": "mon",
}

PROFILE_SOURCES = " UNION ALL ".join(f"""SELECT * FROM (
        SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT client_id) AS client_count,
            count(DISTINCT client_id || last_day({date_column}::DATE)) AS client_months, count(*) - count({date_column}) AS null_days,
            min({date_column}::DATE) AS first_day, max({date_column}::DATE) AS last_day
        FROM {table}
    ), (
        SELECT median(n::DOUBLE) AS median_client_rows, max(n) AS max_client_rows
        FROM (SELECT count(*) AS n FROM {table} GROUP BY client_id)
    )""" for table, date_column in _DATE_COLUMN_BY_TABLE.items())

DUPLICATE_KEYS = """
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'train_targets' AS dataset, client_id, mon AS key_date FROM train_targets
    UNION ALL SELECT 'test_targets', client_id, mon FROM test_targets
    UNION ALL SELECT 'feature_requests', client_id, report_next_end FROM feature_requests
    UNION ALL SELECT 'seq_' || emb_kind, client_id, report_next_end FROM seq_embeddings
)
WHERE key_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

HOLDOUT_INTEGRITY_AUDIT = f"""
SELECT *, {_client_in("test_targets")} AS in_test_targets,
    val_rows * test_rows + bad_dates + unlabelled_months = 0 AND NOT {_client_in("test_targets")} AS clean
FROM (
    SELECT client_id, count(*) FILTER (holdout = 'val') AS val_rows, count(*) FILTER (holdout = 'test') AS test_rows,
        count(*) - count(day) AS bad_dates, count(DISTINCT day) FILTER (labelled IS NULL) AS unlabelled_months
    FROM (SELECT *, {parse_date("report_next_end")} AS day FROM holdout_keys)
    LEFT JOIN (SELECT DISTINCT client_id, mon::DATE AS day, true AS labelled FROM train_targets) USING (client_id, day)
    GROUP BY client_id
)
"""

VALIDATE_INPUTS = f"""
SELECT table_name, coalesce(fault, 'ok') AS verdict, count(*) AS row_count, count(DISTINCT client_id) AS client_count
FROM (
    SELECT 'trx_events' AS table_name, client_id,
        CASE WHEN event_time IS NULL THEN 'no_time' WHEN cumulative_inflation IS NULL THEN 'no_factor'
            WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount' END AS fault
    FROM {NORMALIZED_PAYMENTS}
    UNION ALL
    SELECT 'geo_events', client_id, CASE WHEN event_time IS NULL THEN 'no_time'
        WHEN geohash_4 IS NULL OR geohash_5 IS NULL OR geohash_6 IS NULL THEN 'missing_cell' END
    FROM geo_events
    UNION ALL
    SELECT 'dialogs', client_id, CASE WHEN event_time IS NULL THEN 'no_time' {_vector_validation_cases("embedding", 768)} END
    FROM dialogs
    UNION ALL
    SELECT 'seq_embeddings', client_id, CASE WHEN day IS NULL THEN 'bad_date'
        WHEN day != last_day(day) THEN 'not_month_end' {_vector_validation_cases("emb_trx", 256)} END
    FROM (SELECT *, {parse_date("report_next_end")} AS day FROM seq_embeddings)
)
GROUP BY ALL
"""

SCORING_SNAPSHOT = f"""
WITH labels AS {MERGED_LABELS}, due AS (
    SELECT client_id, {next_month_end("coalesce(max(mon), (SELECT max(mon) FROM labels))")} AS report_next_end,
        count(mon) AS label_months, coalesce(sum({render_each("#", joiner=" + ")}), 0)::BIGINT AS purchases,
        max(mon) FILTER (is_target = 1) AS last_buy
    FROM (SELECT DISTINCT client_id FROM scoring_clients) LEFT JOIN labels USING (client_id) GROUP BY client_id
)
SELECT due.* EXCLUDE (last_buy), coalesce(report_next_end - last_buy, 0)::INT AS days_last_buy,
    {render_each("count(*) FILTER (source = '#') AS #_cnt", _EVENT_TABLES)},
    {render_each("max(event_time) FILTER (source = '#') AS last_#_time", _EVENT_TABLES)}
FROM due LEFT JOIN {_ALL_EVENTS} seen ON seen.client_id = due.client_id AND {age("event_time")} >= 1
GROUP BY ALL
"""
