"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favor simplicity, using range joins and full-group aggregations, and share no logic with the
jobs. They assume small tables, registered as views under their own names, and the jobs' default settings.
"""

from collections.abc import Iterable
from itertools import combinations

TARGETS = ["target_1", "target_2", "target_3", "target_4"]
LABELS = [*TARGETS, "is_target"]

_TARGET_PAIRS = list(combinations("1234", 2))
TARGET_TRIPLES = ["123", "134", "124", "234"]
# SQL expression for each tracked label in terms of the four target columns.
LABEL_EXPRESSIONS = {
    **{target: target for target in TARGETS},
    "is_target": "target_1 | target_2 | target_3 | target_4",
    **{f"is_target_{a}_{b}": f"target_{a} | target_{b}" for a, b in _TARGET_PAIRS},
    **{f"is_target_{a}_and_{b}": f"target_{a} & target_{b}" for a, b in _TARGET_PAIRS},
    **{
        f"is_target_{a}{b}{c}": f"target_{a} | target_{b} | target_{c}"
        for a, b, c in TARGET_TRIPLES
    },
    "is_target_cnt": "target_1 + target_2 + target_3 + target_4",
}


def render_each(template: str, values: Iterable = TARGETS, joiner: str = ", ") -> str:
    """Substitute each value for ``#`` in ``template`` and join the results with ``joiner``."""
    return joiner.join(template.replace("#", str(value)) for value in values)


def month_ends(first_month: str, last_month: str) -> str:
    """Build a subquery of the month-end dates (``report_next_end``) in an inclusive range of months."""
    month_starts = f"generate_series(DATE '{first_month}-01', DATE '{last_month}-01', INTERVAL 1 MONTH)"
    return f"(SELECT last_day(day) AS report_next_end FROM {month_starts} AS days(day))"


def next_month_end(timestamp: str) -> str:
    """Build an expression for the last day of the month following ``timestamp``."""
    return f"last_day(date_trunc('month', {timestamp}) + INTERVAL 1 MONTH)"


def age(timestamp: str, report_month: str = "report_next_end") -> str:
    """Build an expression for the number of calendar months from ``timestamp`` to ``report_month``."""
    return f"date_diff('month', {timestamp}, {report_month})"


def parse_date(text: str) -> str:
    """Build an expression that parses a ``yyyy-MM-dd`` string as a date (null if malformed)."""
    return rf"(CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({text} AS DATE) END)"


def usable(vector: str, dim: int) -> str:
    """Build a predicate that checks that ``vector`` has exactly ``dim`` elements, all finite."""
    return f"(len({vector}) = {dim} AND len(list_filter({vector}, lambda x: isfinite(x))) = {dim})"


def cosine_similarity(left: str, right: str) -> str:
    """Build a cosine similarity expression that yields 0 for a zero vector and null if either vector is null."""
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return (
        f"(list_dot_product({left}, {right}) / coalesce(nullif({norm_product}, 0), 1))"
    )


def mean_vectors(table: str, group_keys: str) -> str:
    """Build a subquery of the count (``members``) and element-wise ``mean`` of the vectors ``v`` in each group."""
    return f"""(
        SELECT {group_keys}, max(members) AS members, list(value ORDER BY place) AS mean
        FROM (
            SELECT {group_keys}, place, count(*) AS members, avg(x) AS value
            FROM (SELECT {group_keys}, unnest(v) AS x, generate_subscripts(v, 1) AS place FROM {table})
            GROUP BY ALL
        )
        GROUP BY ALL
    )"""


def merged(table: str) -> str:
    """Build a subquery that merges labels into one row per client-month and adds ``is_target``."""
    return f"""(
        SELECT client_id, mon::DATE AS mon, {render_each("max(#)::INT AS #")}, max({LABEL_EXPRESSIONS["is_target"]})::INT AS is_target
        FROM {table} GROUP BY ALL
    )"""


ALL_TARGETS = "(FROM train_targets UNION ALL BY NAME FROM test_targets)"
MERGED_LABELS = merged(ALL_TARGETS)
FEATURE_MONTHS = month_ends("2022-02", "2023-02")

REQUESTS = f"""(
    FROM (SELECT DISTINCT client_id, {parse_date("report_next_end")} AS report_next_end FROM feature_requests)
    WHERE report_next_end = last_day(report_next_end)
)"""

VALID_DIALOGS = f"""usable AS MATERIALIZED (
    SELECT client_id, event_time, embedding::DOUBLE[] AS v FROM dialogs WHERE {usable("embedding", 768)}
)"""

NORMALIZED_PAYMENTS = """(
    SELECT t.*, cumulative_inflation,
        if(isnan(amount), NULL, amount) * (CASE WHEN currency = 11 THEN 1 WHEN currency IN (1, 14) THEN 70 ELSE 20 END)
            * cumulative_inflation AS normal_amount
    FROM trx_events t LEFT JOIN inflation ON rate_year = year(event_time) AND rate_month = month(event_time)
)"""


def requests_for(events_table: str) -> str:
    """Build a subquery of the requests from February 2022 through the month after the table's latest event."""
    latest_report_month = (
        f"(SELECT {next_month_end('max(event_time)')} FROM {events_table})"
    )
    return f"(FROM {REQUESTS} WHERE report_next_end BETWEEN DATE '2022-02-01' AND {latest_report_month})"
