"""Geo event jobs. ``bounds="legacy"`` reproduces older tables; see ``operators.windows``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from monthwise.functions.dates import shift_months
from monthwise.months import CLIENT_MONTH_KEY, Months
from monthwise.operators import geo
from monthwise.operators.ordering import add_row_number
from monthwise.operators.profiling import histogram, impute_median
from monthwise.operators.relational import fill_missing
from monthwise.operators.skew import (
    HotKeys,
    apply_per_client,
    scaled_shuffle_partitions,
)
from monthwise.operators.windows import (
    HALF_YEAR,
    Bounds,
    count_under_both_bounds,
    join_client_months,
    within_reach,
)
from monthwise.plans.common import (
    FEATURE_MONTHS,
    ORIGIN,
    REQUESTED_MONTHS,
    answerable,
    load_purchases,
    load_requested_keys,
)
from monthwise.session import materialize, run_concurrently
from monthwise.sources.readers import InputsOrFolder, load
from monthwise.sources.schemas import TARGETS
from monthwise.sources.tables import Outputs, Table


def geo_cell_month_stats(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    first_month: str = FEATURE_MONTHS.first,
    month_count: int = 13,
    bounds: Bounds = "calendar",
) -> DataFrame:
    """Write monthly traffic and visitor purchase statistics per cell, using the train labels."""
    months = Months.counted(first_month, month_count)
    purchases = load_purchases(spark, inputs, "train_targets")

    def build_labelled_visits(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return geo.join_visitor_labels(
            geo.month_visits(events, months, bounds=bounds), purchases, hot_keys
        )

    events = load(spark, inputs, "geo_events")
    hot_clients = HotKeys.find(events)
    with scaled_shuffle_partitions(spark, hot_clients.all_rows):
        stats = geo.cell_label_stats(
            apply_per_client(events, build_labelled_visits, hot_clients)
        )
        return _publish_by_level(spark, output_dir, "geo_cell_month_stats", stats)


def geo_client_cell_shares(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    months: Months = FEATURE_MONTHS,
    bounds: Bounds = "calendar",
) -> DataFrame:
    """Write the cells visited in each client-month, with each cell's share of the visits."""

    def compute_cell_shares(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return geo.client_cell_share(
            geo.month_visits(events, months, bounds=bounds), hot_keys
        )

    events = load(spark, inputs, "geo_events")
    hot_clients = HotKeys.find(events)
    with scaled_shuffle_partitions(spark, hot_clients.all_rows):
        return _publish_by_level(
            spark,
            output_dir,
            "geo_client_cell_shares",
            apply_per_client(events, compute_cell_shares, hot_clients),
        )


def geo_client_top_cell(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    months: Months = FEATURE_MONTHS,
    bounds: Bounds = "calendar",
) -> DataFrame:
    """Write the most visited cell for each client-month."""
    events = load(spark, inputs, "geo_events")
    hot_clients = HotKeys.find(events)
    with scaled_shuffle_partitions(spark, hot_clients.all_rows):
        top_cells = apply_per_client(
            events,
            lambda df, _: geo.top_cell(geo.month_visits(df, months, bounds=bounds)),
            hot_clients,
        )
        return _publish_by_level(spark, output_dir, "geo_client_top_cell", top_cells)


def geo_cell_popularity(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    key_list: DataFrame | None = None,
    months: Months = REQUESTED_MONTHS,
    bounds: Bounds = "calendar",
) -> DataFrame:
    """Write requested clients' traffic and purchases per coarse cell, over one-month and six-month windows."""
    requests = load_requested_keys(spark, inputs, key_list)
    with _requested_visits(
        spark, inputs, requests, months, bounds, geo.COARSE_LEVELS
    ) as visits:
        return Outputs(spark, output_dir).sink_parquet(
            "geo_cell_popularity", geo.cell_popularity(visits)
        )


def build_geo_features(
    spark: SparkSession,
    inputs: InputsOrFolder,
    requests: DataFrame,
    months: Months = REQUESTED_MONTHS,
    bounds: Bounds = "calendar",
    cell_table: str | None = None,
) -> DataFrame:
    """Build ``geo_client_features`` without writing it. Profiles and cell stats share one shuffle of the events."""
    with _requested_visits(
        spark, inputs, requests, months, bounds, geo.GEOHASH_LEVELS
    ) as visit_counts:
        visits = materialize(visit_counts)
    cell_stats = (
        Table(spark, cell_table).read() if cell_table else geo.cell_popularity(visits)
    )
    return geo.enrich_with_cell_stats(
        geo.client_geo_profile(visits),
        cell_stats,
        "mode_geohash_4",
        _find_hot_cells(visits),
    )


def geo_client_features(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    key_list: DataFrame | None = None,
    months: Months = REQUESTED_MONTHS,
    bounds: Bounds = "calendar",
    cell_table: str | None = None,
) -> DataFrame:
    """Write 58 geo features for each requested client-month with an event in its six-month window.

    The features cover the six-month and one-month windows at three geohash levels, plus the popularity of the
    month's most visited coarse cell. ``cell_table`` is the path of an existing ``geo_cell_popularity`` table to reuse.
    """
    requests = load_requested_keys(spark, inputs, key_list)
    with scaled_shuffle_partitions(spark, requests.count() * len(geo.GEOHASH_LEVELS)):
        features = build_geo_features(
            spark, inputs, requests, months, bounds, cell_table
        )
        return Outputs(spark, output_dir).sink_parquet("geo_client_features", features)


def geo_client_features_legacy(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    key_list: DataFrame | None = None,
    months: Months = REQUESTED_MONTHS,
) -> DataFrame:
    """Write the 58 geo features using legacy window bounds, for models trained with those bounds."""
    requests = load_requested_keys(spark, inputs, key_list)
    with scaled_shuffle_partitions(spark, requests.count() * len(geo.GEOHASH_LEVELS)):
        features = build_geo_features(spark, inputs, requests, months, "legacy")
        return Outputs(spark, output_dir).sink_parquet(
            "geo_client_features_legacy", features
        )


def geo_top_five_cells(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    months: Months = FEATURE_MONTHS,
    count: int = 5,
) -> DataFrame:
    """Return each client's most visited cells over the trailing six months, with their share of all visits."""

    def rank_cells(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return geo.top_cells(
            geo.half_year_visits(events, months, hot=hot_keys), count, hot_keys
        )

    top_cells = apply_per_client(load(spark, inputs, "geo_events"), rank_cells)
    return top_cells.select(
        "geo_level",
        *CLIENT_MONTH_KEY,
        "cell_rank",
        "cell",
        "freq",
        "prc_use",
        "cum_prc_use",
    )


def cells_per_client_histogram(
    spark: SparkSession, inputs: InputsOrFolder, *, bins: int = 10
) -> DataFrame:
    """Return a histogram of distinct cells visited per client-month, for each geohash level."""

    def count_distinct_cells(events: DataFrame, _: HotKeys) -> DataFrame:
        return (
            geo.month_visits(events)
            .groupBy(*geo.CLIENT_LEVEL_KEY)
            .agg(F.count("*").alias("cells"))
        )

    counts = apply_per_client(load(spark, inputs, "geo_events"), count_distinct_cells)
    return histogram(counts, "cells", ["geo_level"], bins).withColumnRenamed(
        "row_count", "client_months"
    )


def geo_features_median_imputed(
    spark: SparkSession, inputs: InputsOrFolder, *, months: Months = FEATURE_MONTHS
) -> DataFrame:
    """Return six-month and one-month coarse-cell metrics, imputing inactive months with the report month's medians."""
    metric_columns = {
        "sum_geo_trx": "cnt",
        "cnt_geo": "nunique",
        "freq": "cnt_mode",
        "prc_use": "prc_visit",
    }
    profile = _build_coarse_profile(
        load(spark, inputs, "geo_events"), months
    ).selectExpr(
        *CLIENT_MONTH_KEY,
        *(f"ftime_{source} AS {name}_ftime" for name, source in metric_columns.items()),
        *(f"month_{source} AS {name}" for name, source in metric_columns.items()),
        "month_cnt IS NULL AS imputed",
    )
    return impute_median(profile, list(metric_columns), ["report_next_end"])


def geo_halfyear_cell_enrichment(
    spark: SparkSession, inputs: InputsOrFolder, *, months: Months = FEATURE_MONTHS
) -> DataFrame:
    """Enrich each client's top six-month cell with that cell's traffic and purchase rates for the last month.

    Includes clients inactive that month. Cell stats cover all visitors, so the features don't depend on sampling.
    """
    valid_events = load(spark, inputs, "geo_events").filter("geohash_4 IS NOT NULL")
    purchases = load_purchases(spark, inputs)

    def build_labelled_visits(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return geo.join_visitor_labels(
            geo.half_year_visits(events, months, geo.COARSE_LEVELS, hot=hot_keys),
            purchases,
            hot_keys,
        )

    visits = materialize(apply_per_client(valid_events, build_labelled_visits))
    last_month_visits = visits.filter("month_freq > 0").withColumn(
        "freq", col("month_freq")
    )
    cell_stats = geo.cell_traffic(last_month_visits, TARGETS).selectExpr(
        "cell AS geohash_4",
        "report_next_end",
        "count_trx",
        "uniq_clients",
        *(f"cur_sum_{target} / uniq_clients AS rate_{target}" for target in TARGETS),
    )
    top_cells = geo.visit_profile(visits).selectExpr(
        *CLIENT_MONTH_KEY, "ftime_mode AS geohash_4_ftime"
    )
    return fill_missing(
        geo.enrich_with_cell_stats(
            top_cells, cell_stats, "geohash_4_ftime", _find_hot_cells(visits)
        )
    )


def window_bounds_comparison(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    months: Months = FEATURE_MONTHS,
    origin: date = ORIGIN,
) -> DataFrame:
    """Count each client's events under both legacy and calendar window bounds, to reconcile old and new features."""
    return count_under_both_bounds(load(spark, inputs, "geo_events"), months, origin)


def client_geo_timeline(
    spark: SparkSession, inputs: InputsOrFolder, output_dir: str | None = None
) -> DataFrame:
    """Write every timestamped event with its ascending and descending row number per client.

    Timestamp ties are broken by geohash. Each file is sorted by client and event number.
    """
    order_cols = ["event_time", *(f"geohash_{level}" for level in geo.GEOHASH_LEVELS)]
    events = load(spark, inputs, "geo_events").filter("event_time IS NOT NULL")
    timeline = add_row_number(events, ["client_id"], order_cols).selectExpr(
        "client_id",
        "position AS event_no",
        "group_rows - position + 1 AS from_end",
        *order_cols,
    )
    sorted_timeline = timeline.sortWithinPartitions("client_id", "event_no")
    return Outputs(spark, output_dir).sink_parquet(
        "client_geo_timeline", sorted_timeline
    )


def _publish_by_level(
    spark: SparkSession, output_dir: str | None, name: str, rows: DataFrame
) -> DataFrame:
    """Write CSV partitioned by geohash level, with the observation month and report month as the first columns."""
    other_cols = [
        column
        for column in rows.columns
        if column not in ("geo_level", "report_next_end")
    ]
    with_report_end = rows.withColumn("report_end", shift_months("report_next_end", -1))
    output_df = with_report_end.selectExpr(
        "geo_level", "report_end", "report_next_end", *other_cols
    )
    return Outputs(spark, output_dir).sink_csv(
        name, output_df, partition_by="geo_level"
    )


@contextmanager
def _requested_visits(
    spark: SparkSession,
    inputs: InputsOrFolder,
    requests: DataFrame,
    months: Months,
    bounds: Bounds,
    levels: Sequence[int],
) -> Iterator[DataFrame]:
    """Yield ``half_year_visits`` for the requested client-months, joined with their ``window_purchases``.

    Evaluate the result inside the ``with`` block, where shuffle partitions are scaled to the event count.
    """
    events = load(spark, inputs, "geo_events")
    requests, window_events, hot_clients, purchases = run_concurrently(
        spark,
        partial(answerable, requests, events, months),
        partial(within_reach, events, requests, months, HALF_YEAR, bounds),
        partial(HotKeys.find, events),
        lambda: geo.window_purchases(load_purchases(spark, inputs), months, bounds),
    )

    def build_visits(client_events: DataFrame, hot_keys: HotKeys) -> DataFrame:
        visit_counts = geo.half_year_visits(
            client_events, months, levels, bounds, requests=requests, hot=hot_keys
        )
        return join_client_months(visit_counts, purchases, hot_keys)

    with scaled_shuffle_partitions(spark, hot_clients.all_rows):
        yield apply_per_client(window_events, build_visits, hot_clients)


def _find_hot_cells(visits: DataFrame) -> HotKeys:
    return HotKeys.find(
        visits.filter("geo_level = 4").selectExpr("cell AS geohash_4"), "geohash_4"
    )


def _build_coarse_profile(events: DataFrame, months: Months) -> DataFrame:
    valid_events = events.filter("geohash_4 IS NOT NULL")
    return apply_per_client(
        valid_events,
        lambda df, hot_keys: geo.visit_profile(
            geo.half_year_visits(df, months, geo.COARSE_LEVELS, hot=hot_keys)
        ),
    )
