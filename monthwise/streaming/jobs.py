"""The streaming jobs. Each reads ``<inputs>/<table>.parquet`` as a landing folder and returns its table.

Started again with the same ``output_dir``, a job resumes where it stopped, losing and doubling nothing.
Results don't depend on how rows are cut into batches or on the order in which they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, last_day, lit

from monthwise.functions.vectors import is_valid_vector
from monthwise.months import CLIENT_MONTH_KEY
from monthwise.operators.batches import combine_duplicates
from monthwise.operators.geo import explode_geo_levels
from monthwise.operators.labels import (
    PURCHASE_LABELS,
    cast_label_types,
    with_any_purchase,
)
from monthwise.operators.money import adjust_inflation, normalize_currency
from monthwise.operators.relational import nan_to_null, union_all, union_tagged
from monthwise.operators.similarity import prototype_set, prototype_similarity
from monthwise.operators.validation import check_dialogs, split_by_verdict
from monthwise.plans.common import (
    LABEL_TABLES,
    load_inflation_factors,
    with_report_month,
)
from monthwise.plans.incremental import DialogPathStore, GeoProfileStore
from monthwise.sources.readers import InputsOrFolder, load
from monthwise.sources.schemas import DIALOG_DIM, TARGETS
from monthwise.streaming.runtime import (
    AVAILABLE_NOW,
    COMPACTION_THRESHOLD,
    Pace,
    StreamJob,
)


def stream_normalize_transactions(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Normalize and append payments, partitioned by event month. Quarantine those with no inflation factor."""
    job = StreamJob(spark, inputs, output_dir, "normalized_payments", pace)
    payments_df = nan_to_null(
        job.read("trx_events").select("client_id", "event_time", "amount", "currency")
    )
    checked_df = adjust_inflation(
        normalize_currency(payments_df), load_inflation_factors(spark, inputs), "mark"
    )
    normalized_df, rejected_df = split_by_verdict(checked_df)
    output_df = normalized_df.withColumn("event_month", last_day("event_time"))
    job.run(
        table=output_df.writeStream.partitionBy("event_month").option(
            "path", job.folder("table")
        ),
        quarantine=rejected_df.writeStream.option("path", job.folder("quarantine")),
    )
    return (
        spark.read.schema(output_df.schema)
        .parquet(job.folder("table"))
        .drop("event_month")
    )


def stream_cell_traffic(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly event counts and exact distinct visitor counts per cell at three geohash levels."""
    job = StreamJob(spark, inputs, output_dir, "cell_traffic", pace)
    keys = ["geo_level", "report_next_end", "cell"]
    events_df = (
        explode_geo_levels(with_report_month(job.read("geo_events")))
        .select(*keys, "client_id")
        .dropna()
    )
    # Deduplication emits each visitor once per cell and month, so both metrics reduce to row counts.
    visitors_df = combine_duplicates(events_df).drop("copies").dropDuplicates()
    tagged_df = union_tagged({"event": events_df, "visitor": visitors_df})
    traffic_df = tagged_df.groupBy(*keys).agg(
        expr("count_if(type = 'event') AS count_trx"),
        expr("count_if(type = 'visitor') AS uniq_clients"),
    )
    return job.keep_upserted(traffic_df, keys, "report_next_end")


def stream_client_modal_cell(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track each client's most frequent level-6 geohash cell over a sliding six-month window.

    Counts are stored in a table because a highly mobile client's cells would not fit in one state row.
    """
    job = StreamJob(spark, inputs, output_dir, "modal_cells", pace)
    columns = (
        "ftime_cnt AS cnt",
        "ftime_nunique AS nunique",
        "ftime_mode AS mode_cell",
        "ftime_cnt_mode AS cnt_mode",
        "ftime_prc_visit AS prc_visit",
    )
    store = GeoProfileStore(
        job.outputs,
        "modal_cells",
        level=6,
        columns=columns,
        merge_after=COMPACTION_THRESHOLD,
    )
    return job.feed(job.read("geo_events"), store)


def stream_label_totals(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly counts of labelled clients and buyers, counting duplicate client-months once."""
    job = StreamJob(spark, inputs, output_dir, "label_totals", pace)
    labels_df = with_any_purchase(cast_label_types(job.read(*LABEL_TABLES))).withColumn(
        "labelled", lit(1)
    )
    flags_df = labels_df.unpivot(
        ["client_id", "mon"], ["labelled", *PURCHASE_LABELS], "fact", "holds"
    )
    distinct_flags_df = (
        combine_duplicates(flags_df.filter("holds = 1"))
        .select("client_id", "mon", "fact")
        .dropDuplicates()
    )
    totals_df = distinct_flags_df.groupBy("mon").agg(
        expr("count_if(fact = 'labelled') AS labelled_clients"),
        *(
            expr(f"count_if(fact = '{label}') AS sum_{label}")
            for label in PURCHASE_LABELS
        ),
    )
    return job.keep_upserted(totals_df, ["mon"])


def stream_purchase_profile(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one purchase profile per client. State is stored as sets of months, so duplicates have no effect."""
    job = StreamJob(spark, inputs, output_dir, "purchase_profiles", pace)
    labels_df = cast_label_types(job.read(*LABEL_TABLES))
    month_sets_df = labels_df.groupBy("client_id").agg(
        expr("collect_set(mon) AS labelled"),
        *(
            expr(f"collect_set(if({target} = 1, mon, NULL)) AS {target}")
            for target in TARGETS
        ),
    )
    purchase_months_sql = f"concat({', '.join(TARGETS)})"
    profiles_df = month_sets_df.selectExpr(
        "client_id",
        "bigint(size(labelled)) AS label_months",
        "array_max(labelled) AS latest_mon",
        *(f"bigint(size({target})) AS sum_{target}" for target in TARGETS),
        f"array_min({purchase_months_sql}) AS first_buy_mon",
        f"array_max({purchase_months_sql}) AS last_buy_mon",
        f"bigint(size(filter({purchase_months_sql}, m -> months_between(array_max(labelled), m) < 3))) AS recent_purchases",
    )
    return job.keep_upserted(profiles_df, ["client_id"])


def stream_dialog_sentiment(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Maintain monthly statistics of positive and negative dialog sentiment scores per client."""
    job = StreamJob(spark, inputs, output_dir, "dialog_sentiment", pace)
    polarities = ["positive_emb", "negative_emb"]
    prototypes = prototype_set(load(spark, inputs, "dialog_topics"), dim).only(
        polarities
    )
    valid_df, rejected_df = split_by_verdict(check_dialogs(job.read("dialogs"), dim))
    scored_df = with_report_month(prototype_similarity(valid_df, prototypes))
    agg_templates = {
        "sum": "sum({})",
        "mean": "avg({})",
        "min": "min({})",
        "max": "max({})",
        "std": "nvl(stddev({}), 0)",
    }
    sentiment_df = scored_df.groupBy(*CLIENT_MONTH_KEY).agg(
        expr("count(*) AS dialog_count"),
        *(
            expr(template.format(f"scores[{index}]")).alias(f"{stat}_{polarity}")
            for index, polarity in enumerate(polarities)
            for stat, template in agg_templates.items()
        ),
    )
    quarantine_writer = rejected_df.writeStream.option("path", job.folder("quarantine"))
    return job.keep_upserted(
        sentiment_df, CLIENT_MONTH_KEY, "report_next_end", quarantine=quarantine_writer
    )


def stream_dialog_path(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Maintain each client's dialog embedding trajectory, handling out-of-order arrivals."""
    job = StreamJob(spark, inputs, output_dir, "dialog_paths", pace)
    store = DialogPathStore(job.outputs, "dialog_paths", dim, COMPACTION_THRESHOLD)
    return job.feed(
        job.read("dialogs").filter(is_valid_vector("embedding", dim)), store
    )


def stream_dialog_label_join(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join each client-month of dialogs to the next month's labels, regardless of which arrives first.

    The streams are unioned and aggregated. Unlike a stream-stream join, this keeps one state row per
    client-month and avoids fan-out on duplicate rows.
    """
    job = StreamJob(spark, inputs, output_dir, "labelled_dialogs", pace)
    dialogs_df = with_report_month(job.read("dialogs")).select(
        *CLIENT_MONTH_KEY, "event_time"
    )
    labels_df = cast_label_types(job.read(*LABEL_TABLES)).withColumnRenamed(
        "mon", "report_next_end"
    )
    combined_df = union_all([dialogs_df, labels_df])
    monthly_df = combined_df.groupBy(*CLIENT_MONTH_KEY).agg(
        expr("count(event_time) AS dialog_count"),
        expr("max(event_time) AS last_dialog_time"),
        *(expr(f"max({target}) AS {target}") for target in TARGETS),
    )
    return job.keep_upserted(
        monthly_df.filter("dialog_count > 0 AND target_1 IS NOT NULL"),
        CLIENT_MONTH_KEY,
        "report_next_end",
    )


def stream_client_coverage(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a client registry with row counts per event source and first-seen and last-seen timestamps."""
    job = StreamJob(spark, inputs, output_dir, "client_register", pace)
    sources = {"geo": "geo_events", "trx": "trx_events", "dialog": "dialogs"}
    events_df = union_tagged(
        {
            name: job.read(table).select("client_id", "event_time")
            for name, table in sources.items()
        }
    )
    registry_df = events_df.groupBy("client_id").agg(
        *(expr(f"count_if(type = '{name}') AS {name}_rows") for name in sources),
        expr("min(event_time) AS first_seen"),
        expr("max(event_time) AS last_seen"),
    )
    return job.keep_upserted(registry_df, ["client_id"])
