"""DuckDB SQL for the results of the payment jobs."""

from monthwise.plans.common_sql import NORMALIZED_PAYMENTS, REQUESTS, age, render_each
from monthwise.sources.schemas import PARTY_CODES, TRANSACTION_CODES

_COLUMN_REPORT_TEMPLATE = """
SELECT '#' AS column_name,
    CASE WHEN NOT whole THEN 'float'
        WHEN coalesce(low >= -128 AND high <= 127, true) THEN 'tinyint'
        WHEN low >= -32768 AND high <= 32767 THEN 'smallint'
        WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int' ELSE 'bigint' END AS stored_type,
    row_count,
    if(whole, 0, missing) AS null_count,
    CASE WHEN NOT whole THEN low::FLOAT WHEN missing > 0 THEN least(low, 0) ELSE low END AS min_value,
    CASE WHEN NOT whole THEN high::FLOAT WHEN missing > 0 THEN greatest(high, 0) ELSE high END AS max_value
FROM (
    SELECT coalesce(bool_and(x = floor(x) AND abs(x) < 2 ^ 63), true) AS whole, min(x) AS low, max(x) AS high,
        count(*) AS row_count, count(*) - count(x) AS missing
    FROM (SELECT if(isnan(#::DOUBLE), NULL, #::DOUBLE) AS x FROM trx_events)
)"""

COMPACT_TRANSACTIONS = render_each(
    _COLUMN_REPORT_TEMPLATE, ["amount", *TRANSACTION_CODES], " UNION ALL "
)

NORMALIZE_TRANSACTIONS = f"""
SELECT client_id, event_time, if(isnan(amount), NULL, amount) AS amount, event_type, event_subtype,
    {render_each("if(isnan(#), NULL, #) AS #", ["currency", *PARTY_CODES])}, normal_amount
FROM {NORMALIZED_PAYMENTS} WHERE cumulative_inflation IS NOT NULL
"""

_UNPIVOTED_CODES = render_each(
    "SELECT '#' AS column_name, #::DOUBLE AS code FROM trx_events",
    TRANSACTION_CODES,
    " UNION ALL ",
)

TRANSACTION_CODE_COUNTS = f"""
SELECT column_name, code, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, code)::INT AS freq_rank
FROM ({_UNPIVOTED_CODES}) WHERE NOT isnan(code) GROUP BY column_name, code
"""

LARGEST_TRANSACTIONS = f"""
SELECT normal_amount, client_id, event_time, amount, if(isnan(currency), NULL, currency) AS currency
FROM {NORMALIZED_PAYMENTS} WHERE isfinite(normal_amount) ORDER BY ALL DESC NULLS LAST LIMIT 100
"""

_WINDOW_FEATURES = f"""(
    SELECT client_id, report_next_end, count(*) AS {{0}}_cnt, count(DISTINCT event_type) AS {{0}}_nunique_event_type,
        sum(value) AS {{0}}_sum_amount, avg(value) AS {{0}}_mean_amount,
        min(value) AS {{0}}_min_amount, max(value) AS {{0}}_max_amount
    FROM {REQUESTS}
    JOIN (SELECT *, if(isfinite(amount), normal_amount, NULL) AS value FROM {NORMALIZED_PAYMENTS}) USING (client_id)
    WHERE {age("event_time")} BETWEEN 1 AND {{1}} GROUP BY ALL
)"""

TRANSACTION_MONTH_FEATURES = f"""
SELECT * FROM {_WINDOW_FEATURES.format("ftime_trx", 6)}
LEFT JOIN {_WINDOW_FEATURES.format("trx", 1)} USING (client_id, report_next_end)
"""
