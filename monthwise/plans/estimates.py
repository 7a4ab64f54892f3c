"""Approximate jobs that accept a small, documented error to scale at most linearly with input size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import last_day

from monthwise.models.search_index import DialogIndex
from monthwise.months import Months
from monthwise.operators import sketches
from monthwise.operators.distances import diameter_bounds
from monthwise.operators.geo import explode_geo_levels
from monthwise.operators.relational import filter_time_range
from monthwise.operators.sampling import SEED
from monthwise.plans.common import (
    FEATURE_MONTHS,
    LABEL_TABLES,
    ORIGIN,
    load_search_queries,
    load_valid_dialogs,
    load_normalized_payments,
)
from monthwise.sources.readers import InputsOrFolder, load, load_all
from monthwise.sources.schemas import DIALOG_DIM
from monthwise.sources.tables import Outputs


def approx_cell_visitors(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    months: Months = FEATURE_MONTHS,
) -> DataFrame:
    """Estimate distinct visitors per ``geohash_4`` cell over the month, half-year and full history (about 1% error).

    The monthly sketches are written to ``cell_visitor_sketches`` and can be reused for any other range of months.
    """
    monthly_sketches = sketches.build_visitor_sketches(
        load(spark, inputs, "geo_events"), "geohash_4"
    )
    stored_sketches = Outputs(spark, output_dir).sink_parquet(
        "cell_visitor_sketches", monthly_sketches
    )
    return sketches.estimate_visitors(stored_sketches, "geohash_4", months)


def approx_source_overlap(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Estimate each source pair's client overlap to about 1% of their union, without materializing client lists."""
    tables = ("dialogs", "geo_events", "scoring_clients", "trx_events", *LABEL_TABLES)
    dialog, geo, submit, trx, train, test = (
        df.select("client_id") for df in load_all(spark, inputs, *tables)
    )
    source_dfs = {
        "dialog": dialog,
        "geo": geo,
        "submit": submit,
        "target": train.union(test),
        "trx": trx,
    }
    return sketches.estimate_overlaps(source_dfs)


def approx_amount_quantiles(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of normalized amounts per month and payment type."""
    valid_payments = load_normalized_payments(spark, inputs).filter(
        "normal_amount IS NOT NULL"
    )
    payments_with_month = valid_payments.withColumn(
        "report_end", last_day("event_time")
    )
    return sketches.estimate_quantiles(
        payments_with_month, ["report_end", "event_type"], "normal_amount", (50, 90, 99)
    )


def approx_busiest_cells(
    spark: SparkSession, inputs: InputsOrFolder, *, count: int = 10
) -> DataFrame:
    """Estimate the top cells by event count per month and geo level, to within 0.035% of the group's events."""
    events = load(spark, inputs, "geo_events").filter("event_time IS NOT NULL")
    cells = explode_geo_levels(events.withColumn("report_end", last_day("event_time")))
    return sketches.estimate_frequent_values(
        cells, ["geo_level", "report_end"], "cell", count
    ).selectExpr(
        "geo_level",
        "report_end",
        "rank AS cell_rank",
        "cell",
        "estimate AS est_events",
        "total AS total_events",
    )


def approx_dialog_search(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    count: int = 10,
    reuse_index: bool = False,
    dim: int = DIALOG_DIM,
    seed: int = SEED,
) -> DataFrame:
    """Find each search query's approximate nearest neighbor dialogs using a persisted, query-independent index.

    If ``reuse_index`` is set, search the existing index in ``output_dir`` without reading the dialogs.
    """
    outputs = Outputs(spark, output_dir)
    if reuse_index:
        index = DialogIndex.open(outputs)
    else:
        index = DialogIndex.build(
            load_valid_dialogs(spark, inputs, dim), outputs, dim, seed
        )
    hits = index.search(load_search_queries(spark, inputs, dim), count)
    return hits.select("query_id", "hit_rank", "client_id", "event_time", "similarity")


def approx_dialog_diameter(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    months: Months = FEATURE_MONTHS,
    origin: date = ORIGIN,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Bound the maximum pairwise distance between each client's dialogs since ``origin`` to a factor of two."""
    dialogs = filter_time_range(
        load_valid_dialogs(spark, inputs, dim), "event_time", origin, None
    )
    return diameter_bounds(dialogs, months, dim).withColumnRenamed(
        "members", "dialog_count"
    )
