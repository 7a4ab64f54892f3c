"""Default date ranges and input loading helpers shared across jobs."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from monthwise.functions.dates import (
    event_report_month,
    is_month_end,
    parse_date,
    is_in_months,
)
from monthwise.functions.vectors import is_valid_vector
from monthwise.months import Months
from monthwise.operators.labels import merge_labels, cast_label_types
from monthwise.operators.money import present_value
from monthwise.operators.relational import project_columns, union_all
from monthwise.operators.similarity import VectorSet
from monthwise.sources.readers import (
    Inputs,
    InputsOrFolder,
    load,
    load_all,
    scan_rate_table,
)
from monthwise.sources.schemas import TARGETS

# History start date and default report month ranges.
ORIGIN = date(2022, 1, 1)
FEATURE_MONTHS = Months("2022-02", "2023-02")
HISTORY_MONTHS = Months("2022-02", "2023-04")
REQUESTED_MONTHS = Months("2022-02")

LABEL_TABLES = ("train_targets", "test_targets")
# Columns that upstream encoders leave in their output and that must be excluded from the features.
_NON_FEATURE_COLUMNS = ("mon", "report_end", *TARGETS, "is_target")


def load_raw_labels(
    spark: SparkSession, inputs: InputsOrFolder, *tables: str
) -> DataFrame:
    """Load the given label tables (default: both) and cast their columns, without deduplicating."""
    return cast_label_types(
        union_all(load_all(spark, inputs, *(tables or LABEL_TABLES)))
    )


def load_merged_labels(
    spark: SparkSession, inputs: InputsOrFolder, *tables: str
) -> DataFrame:
    """Load the given label tables (default: both), merged into one row per client-month."""
    return merge_labels(load_raw_labels(spark, inputs, *tables))


def load_purchases(
    spark: SparkSession, inputs: InputsOrFolder, *tables: str
) -> DataFrame:
    """Load the merged labels with a purchase, filtering out the far more numerous negatives before the shuffle."""
    return merge_labels(
        load_raw_labels(spark, inputs, *tables).filter(greatest(*TARGETS) == 1)
    )


def load_inflation_factors(
    spark: SparkSession,
    inputs: InputsOrFolder,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the monthly inflation factors from Parquet or CSV."""
    return union_all(
        [
            scan_rate_table(spark, path, headers)
            for path in Inputs.of(inputs).locate("inflation")
        ]
    )


def load_normalized_payments(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Load all payments and add ``normal_amount``, which is null if a finite amount or inflation factor is missing."""
    return present_value(
        load(spark, inputs, "trx_events"), load_inflation_factors(spark, inputs)
    )


def load_requested_keys(
    spark: SparkSession, inputs: InputsOrFolder, keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the keys in ``keys_df`` (default: ``feature_requests``) with a month-end date, keeping duplicates."""
    raw_keys = load(spark, inputs, "feature_requests") if keys_df is None else keys_df
    parsed_keys = raw_keys.select(
        "client_id", parse_date("report_next_end").alias("report_next_end")
    )
    return parsed_keys.filter(is_month_end("report_next_end"))


def answerable(requests: DataFrame, events: DataFrame, months: Months) -> DataFrame:
    """Filter requests to ``months``, capping an open-ended range at the latest event's report month."""
    requests = requests.filter(is_in_months("report_next_end", months))
    if months.has_last:
        return requests
    latest_report_month = events.agg(event_report_month(F.max("event_time"))).first()[0]
    return requests.filter(col("report_next_end") <= lit(latest_report_month))


def load_valid_dialogs(
    spark: SparkSession, inputs: InputsOrFolder, dim: int
) -> DataFrame:
    """Load the dialogs with a valid embedding, including those with a null ``event_time``."""
    return load(spark, inputs, "dialogs").filter(is_valid_vector("embedding", dim))


def load_search_queries(
    spark: SparkSession, inputs: InputsOrFolder, dim: int
) -> VectorSet:
    """Load the search query embeddings in ascending ``query_id`` order."""
    return VectorSet.fetch(
        load(spark, inputs, "search_queries"), "query_id", "embedding", dim
    )


def load_topic_vectors(
    spark: SparkSession, inputs: InputsOrFolder, dim: int
) -> VectorSet:
    """Load the embedding of each topic's combined positive and negative examples, in ascending topic order."""
    return VectorSet.fetch(
        load(spark, inputs, "dialog_topics"), "topic", "posneg_emb", dim
    )


def with_report_month(events: DataFrame) -> DataFrame:
    """Drop events with a null ``event_time`` and add each event's report month as ``report_next_end``."""
    return events.filter("event_time IS NOT NULL").withColumn(
        "report_next_end", event_report_month("event_time")
    )


def load_sequence_embeddings(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Load the sequence embeddings with their extra columns and parse the dates (null if malformed)."""
    embeddings = project_columns(
        load(spark, inputs, "seq_embeddings", extras=True), drop=_NON_FEATURE_COLUMNS
    )
    return embeddings.withColumn("report_next_end", parse_date("report_next_end"))


def filter_valid_embeddings(embeddings: DataFrame, dim: int) -> DataFrame:
    """Filter the output of ``load_sequence_embeddings`` to rows with a month-end date and a valid vector."""
    return embeddings.filter(
        is_month_end("report_next_end") & is_valid_vector("emb_trx", dim)
    )
