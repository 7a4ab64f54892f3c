"""Assign events to the report months whose lookback window contains them.

All months are handled in one query plan, without a range join. ``window_range_columns`` gives the range of report
months an event contributes to. Callers pre-aggregate by those columns, so ``explode_to_report_months`` only
replicates the aggregates. ``assign_windows`` does both steps for callers that need individual events.

Two kinds of window bounds are supported. ``calendar`` windows cover whole months. ``legacy`` windows reproduce
older tables: they end at 00:00 on the month's last day, and a multi-month window starts that many
months plus one day before its end, with both ends inclusive.
"""

from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
)

from monthwise.functions.dates import month_end, month_index, shift_months, is_in_months
from monthwise.months import ALL_MONTHS, CLIENT_MONTH_KEY, Months, month_name
from monthwise.operators import skew
from monthwise.operators.relational import filter_time_range
from monthwise.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    repartition_by_keys,
    salted_join,
)

Bounds = Literal["calendar", "legacy"]

# Window lengths in months. An expanding window is represented by a length that exceeds any valid date range.
MONTH = 1
HALF_YEAR = 6
EXPANDING_WINDOW = 12 * 10_000

WINDOW_RANGE_COLUMNS = ["_month", "_soonest", "_latest"]


def build_report_calendar(spark: SparkSession, months: Months) -> DataFrame:
    """Build one row per report month, with the bounds of its feature month and the start of its half-year window."""
    months.require_closed()
    index = col("id").cast("int")
    return spark.range(
        months.first_number, months.last_number + 1, numPartitions=1
    ).select(
        month_end(index).alias("report_next_end"),
        trunc(month_end(index - 1), "month").alias("report_start"),
        month_end(index - 1).alias("report_end"),
        trunc(month_end(index - HALF_YEAR), "month").alias("half_year_start"),
        _legacy_window_start(month_end(index - 1), HALF_YEAR).alias(
            "legacy_half_year_start"
        ),
    )


def build_client_month_spine(clients: DataFrame, months: Months) -> DataFrame:
    """Explode a table with one row per client to one row per client and report month, without a shuffle."""
    months.require_closed()
    month_indices = sequence(lit(months.first_number), lit(months.last_number))
    exploded_df = clients.withColumn("_report", explode(month_indices))
    return exploded_df.withColumn("report_next_end", month_end("_report")).drop(
        "_report"
    )


def filter_to_window_range(
    events: DataFrame, months: Months, length: int, time: str = "event_time"
) -> DataFrame:
    """Drop events with a null timestamp or outside the window range of ``months``, using predicate pushdown."""

    def get_month_start(month_idx: int) -> datetime:
        return datetime.strptime(month_name(month_idx), "%Y-%m")

    has_lower_bound = months.has_first and length != EXPANDING_WINDOW
    # A legacy window starts up to five days before its first full month.
    start = (
        get_month_start(months.first_number - length) - timedelta(days=5)
        if has_lower_bound
        else None
    )
    end = (
        get_month_start(months.last_number) - timedelta(microseconds=1)
        if months.has_last
        else None
    )
    return filter_time_range(events, time, start, end)


def window_range_columns(
    length: int, bounds: Bounds = "calendar", time: str = "event_time"
) -> list[Column]:
    """Return ``WINDOW_RANGE_COLUMNS``: an event's month index and the offsets to its first and last report months."""
    if bounds not in ("calendar", "legacy"):
        raise ValueError(f"bounds must be 'calendar' or 'legacy', not {bounds!r}")
    min_offset = lit(1)
    max_offset = lit(length)
    if bounds == "legacy":
        min_offset += (col(time) > last_day(time)).cast("int")
        if length not in (MONTH, EXPANDING_WINDOW):
            max_offset += (
                col(time) >= _legacy_window_start(shift_months(time, length), length)
            ).cast("int")
    return [
        column.alias(name)
        for column, name in zip(
            [month_index(time), min_offset, max_offset], WINDOW_RANGE_COLUMNS
        )
    ]


def within_reach(
    events: DataFrame,
    requests: DataFrame,
    months: Months,
    length: int,
    bounds: Bounds = "calendar",
) -> DataFrame:
    """Drop events that fall outside every window of the ``requests`` in ``months``, without shuffling the events.

    The overall time range of the requests is always pushed down to the scan. If there are too many requests to
    broadcast, a Bloom filter on their client IDs is used instead, so some events outside every window may remain.
    """
    report_month = month_index("report_next_end")
    requests_in_range = requests.filter(is_in_months("report_next_end", months))
    num_requests, first_month, last_month = requests_in_range.agg(
        count("*"), F.min(report_month), F.max(report_month)
    ).first()
    if not num_requests:
        return events.limit(0)
    events = filter_to_window_range(
        events, Months(month_name(first_month), month_name(last_month)), length
    )
    if num_requests > skew.MAX_BROADCAST_ROWS:
        return skew.split_by_bloom_filter(events, requests_in_range, ["client_id"])[0]
    request_keys = broadcast(
        requests_in_range.select(
            col("client_id").alias("_client"), report_month.alias("_report")
        )
    )
    event_month, min_offset, max_offset = window_range_columns(length, bounds)
    in_window = (col("client_id") == col("_client")) & (
        col("_report") - event_month
    ).between(min_offset, max_offset)
    return events.join(request_keys, in_window, "left_semi")


def explode_to_report_months(
    df: DataFrame,
    months: Months = ALL_MONTHS,
    requests: DataFrame | None = None,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Explode each row to one row per report month in the range given by its ``WINDOW_RANGE_COLUMNS``.

    Adds ``report_next_end`` and ``in_month``, which flags rows from the month just before the report month. If
    ``requests`` is given, only its client-months are generated; that join is salted for ``hot`` clients.
    """
    first_month = f"greatest(_month + _soonest, {months.first_number})"
    last_month = f"least(_month + _latest, {months.last_number})"
    if requests is None:
        report_months = f"if(_month IS NOT NULL AND {first_month} <= {last_month}, sequence({first_month}, {last_month}), NULL)"
        exploded_df = df.selectExpr("*", f"explode({report_months}) AS _report")
    else:
        requested_months = requests.groupBy("client_id").agg(
            collect_set(month_index("report_next_end")).alias("_wanted")
        )
        exploded_df = (
            salted_join(df, requested_months, ["client_id"], "inner", hot)
            .selectExpr("*", "explode(_wanted) AS _report")
            .filter("_report - _month BETWEEN _soonest AND _latest")
            .filter(col("_report").between(months.first_number, months.last_number))
        )
    report_cols = {
        "report_next_end": month_end("_report"),
        "in_month": expr("_report = _month + 1"),
    }
    return exploded_df.withColumns(report_cols).drop(
        *WINDOW_RANGE_COLUMNS, "_wanted", "_report"
    )


def join_client_months(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Left-join a table with one row per client-month, without reshuffling a ``df`` already partitioned by client.

    Joining on both keys would trigger another shuffle. Instead, each client's lookup rows are collected into a map
    keyed by month, whose size is bounded by the number of months, and the join key is ``client_id`` alone.
    """
    entry = struct(
        "report_next_end",
        struct(*(name for name in lookup_df.columns if name not in CLIENT_MONTH_KEY)),
    )
    month_maps_df = lookup_df.groupBy("client_id").agg(
        map_from_entries(collect_list(entry)).alias("_by_month")
    )
    joined_df = salted_join(df, month_maps_df, ["client_id"], "left", hot)
    return joined_df.withColumn(
        "_own", try_element_at("_by_month", "report_next_end")
    ).select(*df.columns, "_own.*")


def assign_windows(
    events: DataFrame,
    length: int,
    months: Months = ALL_MONTHS,
    *,
    bounds: Bounds = "calendar",
    requests: DataFrame | None = None,
    hot: HotKeys = NO_HOT_KEYS,
    time: str = "event_time",
) -> DataFrame:
    """Return one row per event and report month whose window of ``length`` months contains the event."""
    if length == EXPANDING_WINDOW and requests is None and not months.has_last:
        raise ValueError(
            "An expanding window needs a last report month or a list of requests"
        )
    events_with_range = filter_to_window_range(events, months, length, time).select(
        "*", *window_range_columns(length, bounds, time)
    )
    return explode_to_report_months(events_with_range, months, requests, hot)


def count_under_both_bounds(
    events: DataFrame, months: Months, origin: date
) -> DataFrame:
    """Count each client's events in the month, the half-year and since ``origin``, with calendar and legacy bounds.

    A client-month is returned only if at least one of its six counts is positive.
    """
    months.require_closed()
    _, legacy_min_offset, legacy_max_offset = window_range_columns(HALF_YEAR, "legacy")
    grouped_events = filter_to_window_range(events, months, EXPANDING_WINDOW).groupBy(
        "client_id",
        *window_range_columns(EXPANDING_WINDOW),
        month_index("event_time").alias("month"),
        legacy_min_offset.alias("soonest"),
        legacy_max_offset.alias("latest"),
        expr(f"event_time >= DATE '{origin}' AS since_origin"),
    )
    window_filters = {
        "legacy_month": "age = 1 AND soonest = 1",
        "legacy_ftime": "age >= soonest AND age <= latest",
        "legacy_fullt": "age >= soonest AND since_origin",
        "calendar_month": "age = 1",
        "calendar_ftime": f"age <= {HALF_YEAR}",
        "calendar_fullt": "since_origin",
    }
    # Each client has only a few rows per month. Repartition by client first to avoid shuffling the exploded rows.
    return (
        explode_to_report_months(
            repartition_by_keys(grouped_events.count(), "client_id"), months
        )
        .withColumn("age", month_index("report_next_end") - col("month"))
        .groupBy(*CLIENT_MONTH_KEY)
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in window_filters.items()
            )
        )
        .filter(greatest(*window_filters) > 0)
    )


def _legacy_window_start(window_end: Column, length: int) -> Column:
    return date_sub(add_months(window_end, -length), 1)
