"""Location features. Cells are opaque geohash codes at three levels, from coarse (4) to fine (6).

All features derive from *visits*: one row per client, report month, level and cell. A client with many
locations or a high-traffic cell spans many such rows, which causes skew. Per-client operators take the ``hot``
client keys and are meant to run under ``skew.apply_per_client``; per-cell operators are plain aggregations,
which are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, greatest, lit

from monthwise.functions.dates import shift_months
from monthwise.months import ALL_MONTHS, CLIENT_MONTH_KEY, Months
from monthwise.operators.relational import top_n_per_group
from monthwise.operators.skew import (
    NO_HOT_KEYS,
    TASK_ROWS,
    HotKeys,
    repartition_by_keys,
    salted_join,
    with_group_totals,
)
from monthwise.operators.windows import (
    HALF_YEAR,
    MONTH,
    Bounds,
    assign_windows,
    explode_to_report_months,
    join_client_months,
    filter_to_window_range,
    window_range_columns,
)
from monthwise.session import get_shuffle_partitions
from monthwise.sources.schemas import TARGETS

GEOHASH_LEVELS = (4, 5, 6)
COARSE_LEVELS = (4,)
CLIENT_LEVEL_KEY = [*CLIENT_MONTH_KEY, "geo_level"]
CELL_MONTH_KEY = ["cell", "report_next_end", "geo_level"]

_PROFILE_METRICS = ("cnt", "sum", "mode", "nunique", "cnt_mode", "prc_visit")


def explode_geo_levels(
    events: DataFrame, levels: Sequence[int] = GEOHASH_LEVELS
) -> DataFrame:
    """Return one row per event and level, replacing the ``geohash_`` columns with ``geo_level`` and ``cell``.

    Unlike ``unpivot``, ``explode`` preserves Spark's partitioning information.
    """
    when_clauses = " ".join(f"WHEN {level} THEN geohash_{level}" for level in levels)
    passthrough_cols = [
        name for name in events.columns if not name.startswith("geohash_")
    ]
    exploded_df = events.withColumn("geo_level", explode(lit(list(levels))))
    return exploded_df.selectExpr(
        *passthrough_cols, "geo_level", f"CASE geo_level {when_clauses} END AS cell"
    )


def month_visits(
    events: DataFrame,
    months: Months = ALL_MONTHS,
    levels: Sequence[int] = GEOHASH_LEVELS,
    bounds: Bounds = "calendar",
) -> DataFrame:
    """Aggregate visits to non-null cells in the month before each report month; ``freq`` is the event count."""
    exploded_df = explode_geo_levels(
        assign_windows(events, MONTH, months, bounds=bounds), levels
    )
    return (
        exploded_df.filter("cell IS NOT NULL")
        .groupBy(*CLIENT_LEVEL_KEY, "cell")
        .agg(count("*").alias("freq"))
    )


def half_year_visits(
    events: DataFrame,
    months: Months = ALL_MONTHS,
    levels: Sequence[int] = GEOHASH_LEVELS,
    bounds: Bounds = "calendar",
    *,
    requests: DataFrame | None = None,
    hot: HotKeys = NO_HOT_KEYS,
    weight: str | None = None,
) -> DataFrame:
    """Aggregate visits in the half-year before each report month (``freq``) and its last month (``month_freq``).

    Events without a cell are kept under a null ``cell``. If ``requests`` is given, only those client-months
    are computed. ``weight`` names a count column, for pre-aggregated events.
    """
    monthly_counts = (
        filter_to_window_range(events, months, HALF_YEAR)
        .groupBy(
            "client_id",
            *window_range_columns(HALF_YEAR, bounds),
            *(f"geohash_{level}" for level in levels),
        )
        .agg((F.sum(weight) if weight else count("*")).alias("events"))
    )
    if hot.alone:
        # Repartition hot clients by cell first, so the rows exploded per report month are never shuffled.
        partitioned_df = repartition_by_keys(
            explode_geo_levels(monthly_counts, levels),
            "client_id",
            "geo_level",
            "cell",
            tasks=hot.hot_rows / TASK_ROWS,
        )
        exploded_df = explode_to_report_months(partitioned_df, months, requests, hot)
    else:
        exploded_df = explode_geo_levels(
            explode_to_report_months(monthly_counts, months, requests, hot), levels
        )
    agg_exprs = "sum(events) AS freq", "sum(if(in_month, events, 0)) AS month_freq"
    return exploded_df.groupBy(*CLIENT_LEVEL_KEY, "cell").agg(*map(expr, agg_exprs))


def window_purchases(
    labels: DataFrame, months: Months = ALL_MONTHS, bounds: Bounds = "calendar"
) -> DataFrame:
    """Count each buyer's purchases in the half-year (``<target>``) and month (``month_<target>``) before a report.

    Non-buyers are omitted to keep the table small; treat a missing row as all zeros.
    """
    purchases = labels.filter(greatest(*TARGETS) == 1)
    return (
        assign_windows(
            purchases.repartition("client_id"),
            HALF_YEAR,
            months,
            bounds=bounds,
            time="mon",
        )
        .groupBy(*CLIENT_MONTH_KEY)
        .agg(
            *(F.sum(target).alias(target) for target in TARGETS),
            *(
                expr(f"sum(if(in_month, {target}, 0)) AS month_{target}")
                for target in TARGETS
            ),
        )
    )


def join_visitor_labels(
    visits: DataFrame, labels: DataFrame, hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Join visits to the client's merged labels for the month before the report month, defaulting to 0."""
    purchases = labels.filter(greatest(*TARGETS) == 1).select(
        "client_id", shift_months("mon", 1).alias("report_next_end"), *TARGETS
    )
    return join_client_months(visits, purchases, hot).fillna(0, list(TARGETS))


def cell_traffic(visits: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Count events and distinct visitors per cell and month, and sum each of ``sum_cols`` as ``cur_sum_<name>``."""
    return visits.groupBy(*CELL_MONTH_KEY).agg(
        F.sum("freq").alias("count_trx"),
        count("*").alias("uniq_clients"),
        *(F.sum(name).alias(f"cur_sum_{name}") for name in sum_cols),
    )


def cell_label_stats(labelled_visits: DataFrame) -> DataFrame:
    """Compute ``cell_traffic`` plus each label's sum, median and sample variance, raw and divided by visitor count.

    Expects the output of ``join_visitor_labels``. Labels are binary, so the exact median and variance can be
    derived from the buyer count without sorting a cell's visitors.
    """
    formulas = {
        "median": "(sign(2 * {buyers} - uniq_clients) + 1) / 2",
        "var": "{buyers} / uniq_clients * (uniq_clients - {buyers}) / greatest(uniq_clients - 1, 1)",
    }
    stat_exprs = [
        f"{formula.format(buyers=f'cur_sum_{target}')} AS cur_{stat}_{target}"
        for stat, formula in formulas.items()
        for target in TARGETS
    ]
    stat_cols = [
        f"cur_{stat}_{target}" for stat in ("sum", *formulas) for target in TARGETS
    ]
    return (
        cell_traffic(labelled_visits, TARGETS)
        .selectExpr("*", *stat_exprs)
        .selectExpr(
            "*", *(f"{name} / uniq_clients AS {name}__by_clients" for name in stat_cols)
        )
    )


def cell_popularity(labelled_visits: DataFrame, level: int = 4) -> DataFrame:
    """Aggregate traffic and visitor purchases per cell, over the half-year and over its last month.

    Expects ``half_year_visits`` joined to ``window_purchases``. If the visits were sampled by label, the
    results inherit that selection bias.
    """
    windows = {"pre_ftime": ("freq", ""), "pre_mon": ("month_freq", "month_")}
    agg_exprs = []
    select_exprs = []
    for window, (freq_col, prefix) in windows.items():
        clients_col = f"{window}_uniq_clients"
        purchase_cols = {
            f"{window}_cur_sum_{target}": f"{prefix}{target}" for target in TARGETS
        }
        agg_exprs += [
            f"sum({freq_col}) AS {window}_count_trx",
            f"count_if({freq_col} > 0) AS {clients_col}",
        ]
        agg_exprs += [
            f"sum(if({freq_col} > 0, coalesce({source_col}, 0), 0)) AS {name}"
            for name, source_col in purchase_cols.items()
        ]
        select_exprs += [
            f"{window}_count_trx",
            clients_col,
            *purchase_cols,
            f"{clients_col} AS {window}_cur_uniq_clients",
        ]
        select_exprs += [
            f"{name} / greatest({clients_col}, 1) AS {name}__by_clients"
            for name in purchase_cols
        ]
    return (
        labelled_visits.filter(f"geo_level = {level} AND cell IS NOT NULL")
        .groupBy("cell", "report_next_end")
        .agg(*map(expr, agg_exprs))
        .selectExpr(f"cell AS geohash_{level}", "report_next_end", *select_exprs)
    )


def client_cell_share(visits: DataFrame, hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Add the client's distinct cell count, total event count, and each cell's share of those events."""
    totals = {"cnt_geo": count("*"), "sum_geo_trx": F.sum("freq")}
    return with_group_totals(visits, CLIENT_LEVEL_KEY, totals, hot).withColumn(
        "prc_use", expr("freq / sum_geo_trx")
    )


def top_cell(visits: DataFrame) -> DataFrame:
    """Return the ``client_cell_share`` row for each client's most visited cell, breaking ties by smallest code."""
    return visits.groupBy(*CLIENT_LEVEL_KEY).agg(
        expr(_most_frequent_cell_sql("freq")).alias("cell"),
        F.max("freq").alias("freq"),
        count("*").alias("cnt_geo"),
        F.sum("freq").alias("sum_geo_trx"),
        (F.max("freq") / F.sum("freq")).alias("prc_use"),
    )


def top_cells(visits: DataFrame, n: int, hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Return each client's ``n`` most visited cells with their rank, share and cumulative share of visits."""
    valid_visits = visits.select(*CLIENT_LEVEL_KEY, "cell", "freq").filter(
        "cell IS NOT NULL"
    )
    order_by = [desc("freq"), "cell"]
    visits_with_totals = with_group_totals(
        valid_visits, CLIENT_LEVEL_KEY, {"total": F.sum("freq")}, hot
    )
    running_total = F.sum("freq").over(
        Window.partitionBy(*CLIENT_LEVEL_KEY).orderBy(*order_by)
    )
    shares = {
        "prc_use": col("freq") / col("total"),
        "cum_prc_use": running_total / col("total"),
    }
    return (
        top_n_per_group(visits_with_totals, CLIENT_LEVEL_KEY, order_by, n, "cell_rank")
        .withColumns(shares)
        .drop("total")
    )


def visit_profile(visits: DataFrame) -> DataFrame:
    """Compute six metrics per client, report month and level for the half-year (``ftime_``) and month (``month_``).

    ``cnt`` counts all events. Over non-null cells, ``sum`` is the sum of the cell codes, ``mode`` the most
    frequent cell (smallest on ties), ``nunique`` the distinct count, ``cnt_mode`` the visits to the mode, and
    ``prc_visit`` is ``cnt_mode / cnt``. The monthly metrics are null if the month has no events.
    """
    agg_exprs = []
    for window, freq_col in (("ftime", "freq"), ("month", "month_freq")):
        is_visited = f"cell IS NOT NULL AND {freq_col} > 0"
        metrics = {
            "cnt": f"sum({freq_col})",
            "sum": f"sum(coalesce(cell, 0) * {freq_col})",
            "mode": f"{_most_frequent_cell_sql(freq_col)} FILTER (WHERE {is_visited})",
            "nunique": f"count_if({is_visited})",
            "cnt_mode": f"max(if({is_visited}, {freq_col}, 0))",
            "prc_visit": f"max(if({is_visited}, {freq_col}, 0)) / sum({freq_col})",
        }
        agg_exprs += [
            f"if(sum({freq_col}) > 0, {metrics[name]}, NULL) AS {window}_{name}"
            for name in _PROFILE_METRICS
        ]
    return visits.groupBy(*CLIENT_LEVEL_KEY).agg(*map(expr, agg_exprs))


def client_geo_profile(
    visits: DataFrame, levels: Sequence[int] = GEOHASH_LEVELS
) -> DataFrame:
    """Pivot ``visit_profile`` to one row per client-month: ``ftime_geo_`` columns, then unprefixed monthly ones."""
    pivot_exprs = [
        expr(
            f"max(if(geo_level = {level}, {window}_{name}, NULL)) AS {prefix}{name}_geohash_{level}"
        )
        for window, prefix in (("ftime", "ftime_geo_"), ("month", ""))
        for level in levels
        for name in _PROFILE_METRICS
    ]
    return visit_profile(visits).groupBy(*CLIENT_MONTH_KEY).agg(*pivot_exprs)


def enrich_with_cell_stats(
    profile: DataFrame, cell_stats: DataFrame, cell_col: str, hot_cells: HotKeys
) -> DataFrame:
    """Left join the statistics of the cell in column ``cell_col``; they are null if there is no match.

    ``hot_cells`` holds the hot keys of the cell column in ``cell_stats``. A large share of clients may have a hot
    cell or null as their main cell, so the join is salted for both.
    """
    join_keys = [cell_col, "report_next_end"]
    stats = cell_stats.withColumnRenamed(hot_cells.column, cell_col)
    stat_cols = [name for name in stats.columns if name not in join_keys]
    hot = HotKeys(
        cell_col, {**hot_cells.ways, None: get_shuffle_partitions(profile.sparkSession)}
    )
    return salted_join(profile, stats, join_keys, hot=hot).selectExpr(
        *profile.columns, *stat_cols
    )


def _most_frequent_cell_sql(freq_col: str) -> str:
    """Build a SQL aggregate for the cell with the highest ``freq_col``, breaking ties by smallest code.

    Both criteria are encoded in one exact decimal, because ordering by a struct would make Spark sort every row.
    """
    return f"max_by(cell, CAST({freq_col} AS decimal(16)) * {2**64}BD - cell)"
