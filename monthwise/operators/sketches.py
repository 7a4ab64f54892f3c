"""Approximate aggregations using fixed-size sketches, for cases where exact results would shuffle every client."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    hll_sketch_agg,
    last_day,
    percentile_approx,
    spark_partition_id,
)

from monthwise.months import Months
from monthwise.operators.relational import top_n_per_group, union_tagged
from monthwise.operators.skew import broadcast_if_small, repartition_by_keys
from monthwise.operators.windows import EXPANDING_WINDOW, HALF_YEAR, assign_windows
from monthwise.session import materialize

# HyperLogLog precision (log2 of the bucket count). The standard error is 1.04 / sqrt(2^k): 0.8% and 0.4%.
VISITOR_SKETCH_SIZE = 14
SOURCE_SKETCH_SIZE = 16
# With a frequent-items sketch of this size, any count is off by at most 0.035% of the group's rows.
MAX_TRACKED_ITEMS = 10_000
_MERGE_BUCKETS = 512


def build_visitor_sketches(events: DataFrame, cell_col: str) -> DataFrame:
    """Compute the exact ``events`` count and an HLL sketch of ``visitors`` per cell and month (``report_end``)."""
    return (
        events.dropna(subset=["event_time", cell_col])
        .groupBy(cell_col, last_day("event_time").alias("report_end"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("client_id", VISITOR_SKETCH_SIZE).alias("visitors"),
        )
    )


def estimate_visitors(sketches: DataFrame, cell_col: str, months: Months) -> DataFrame:
    """Estimate each cell's distinct visitors in the month, half-year and all-time windows before each report.

    ``sketches`` comes from ``build_visitor_sketches``. A row is returned only if the half-year window has an event.
    """
    in_half_year = f"months_between(report_next_end, report_end) <= {HALF_YEAR}"
    window_filters = {"month": "in_month", "ftime": in_half_year, "fullt": "true"}
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(visitors) FILTER (WHERE {condition})) AS {window}_visitors"
        )
        for window, condition in window_filters.items()
    ]
    # Each cell has one sketch per month. Repartition by cell first to avoid shuffling the exploded rows.
    return (
        assign_windows(
            repartition_by_keys(sketches, cell_col),
            EXPANDING_WINDOW,
            months,
            time="report_end",
        )
        .groupBy(cell_col, "report_next_end")
        .agg(
            expr(f"sum(events) FILTER (WHERE {in_half_year}) AS ftime_events"),
            *estimates,
        )
        .filter("ftime_events > 0")
    )


def estimate_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct clients for each pair of sources, with the two sources ordered by name.

    Returns the size of each source, of their union (``either``) and of their intersection (``shared``).
    """
    clients = union_tagged(
        {name: df.select("client_id") for name, df in sources.items()}, "source"
    )
    sketch = hll_sketch_agg("client_id", SOURCE_SKETCH_SIZE)
    partial_sketches = clients.groupBy("source", _branch()).agg(sketch.alias("sketch"))
    entries = ", ".join(
        f"'{name}', hll_union_agg(sketch, true) FILTER (WHERE source = '{name}')"
        for name in sources
    )
    return (
        partial_sketches.selectExpr(f"map({entries}) AS sketches")
        .selectExpr("sketches", "explode(sketches) AS (left_set, left_sketch)")
        .selectExpr(
            "left_set", "left_sketch", "explode(sketches) AS (right_set, right_sketch)"
        )
        .filter("left_set < right_set")
        .selectExpr(
            "left_set",
            "right_set",
            "hll_sketch_estimate(left_sketch) AS left_size",
            "hll_sketch_estimate(right_sketch) AS right_size",
            "hll_sketch_estimate(hll_union(left_sketch, right_sketch, true)) AS either",
        )
        .withColumn(
            "shared",
            expr(
                "greatest(0, least(left_size, right_size, left_size + right_size - either))"
            ),
        )
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's exact count ``n`` and ``p<percentile>`` values, with rank error at most 0.01% of ``n``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary_df = df.groupBy(*keys).agg(
        count(value_col).alias("n"),
        percentile_approx(value_col, quantiles, 10_000).alias("q"),
    )
    return summary_df.selectExpr(
        *keys,
        "n",
        *(f"q[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)),
    )


def estimate_frequent_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    k: int,
    tracked: int = MAX_TRACKED_ITEMS,
) -> DataFrame:
    """Return each group's ``k`` most frequent values with their ``rank``, ``estimate`` and the exact group ``total``.

    The sketch only reports values whose frequency exceeds its error bound. Groups too uniform to yield enough
    values fall back to exact counts, so every group gets a complete list.
    """
    df = df.select(*keys, value_col).dropna(subset=[value_col])
    top_k_df = materialize(
        df.groupBy(*keys, _branch())
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate({value_col}, {tracked}) AS sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch"),
        )
        .selectExpr(*keys, "total", f"approx_top_k_estimate(sketch, {k}) AS top")
    )
    is_complete = expr(
        f"size(top) = {k} OR aggregate(top.count, 0L, (a, b) -> a + b) = total"
    )
    counts_df = top_k_df.filter(is_complete).selectExpr(
        *keys, "total", f"inline(top) AS ({value_col}, estimate)"
    )
    incomplete_df = top_k_df.filter(~is_complete).drop("top")
    if not incomplete_df.isEmpty():
        fallback_groups = df.join(
            broadcast_if_small(incomplete_df), list(keys)
        ).groupBy(*keys, "total", value_col)
        counts_df = counts_df.unionByName(
            fallback_groups.agg(count("*").alias("estimate"))
        )
    return top_n_per_group(counts_df, keys, [desc("estimate"), value_col], k, "rank")


def _branch() -> Column:
    """Return a bucket ID for two-stage aggregation, so no single task merges a sketch from every input split."""
    return (spark_partition_id() % _MERGE_BUCKETS).alias("branch")
