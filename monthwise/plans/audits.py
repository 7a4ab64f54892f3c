"""Data quality jobs that audit the inputs for source coverage, invalid records and duplicate keys."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    last_day,
    lit,
    zeroifnull,
)

from monthwise.functions.dates import days_between, event_report_month, parse_date
from monthwise.months import CLIENT_MONTH_KEY, Months
from monthwise.operators import coverage, validation
from monthwise.operators.labels import PURCHASE_LABELS, merge_labels, scoring_keys
from monthwise.operators.profiling import profile_table, repeated_keys
from monthwise.operators.relational import union_all, union_tagged
from monthwise.operators.windows import MONTH, assign_windows, build_report_calendar
from monthwise.plans.common import (
    FEATURE_MONTHS,
    LABEL_TABLES,
    load_inflation_factors,
    load_raw_labels,
    load_requested_keys,
)
from monthwise.session import materialize, run_concurrently
from monthwise.sources.readers import (
    CLIENT_LIST_SCHEMA,
    Inputs,
    InputsOrFolder,
    load,
    load_all,
    scan_clients_by_part,
    scan_csv_keys,
)
from monthwise.sources.schemas import TARGETS
from monthwise.sources.tables import Outputs

EVENT_SOURCES = {"trx": "trx_events", "geo": "geo_events", "dlg": "dialogs"}
_SOURCES = {
    **EVENT_SOURCES,
    "train": "train_targets",
    "test": "test_targets",
    "submit": "scoring_clients",
}


def _load_sources(
    spark: SparkSession, inputs: InputsOrFolder, sources: Mapping[str, str]
) -> dict[str, DataFrame]:
    return dict(zip(sources, load_all(spark, inputs, *sources.values())))


def _build_client_flags(
    spark: SparkSession,
    inputs: InputsOrFolder,
    client_lists: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build per-client flags for presence in each source, having labels (``trg``) and each product ever purchased."""
    client_list_dfs = {
        name: scan_csv_keys(spark, path, CLIENT_LIST_SCHEMA)
        for name, path in (client_lists or {}).items()
    }
    if unsupported_sources := set(client_list_dfs) - {*EVENT_SOURCES, "submit"}:
        raise ValueError(
            f"No client list can stand in for {sorted(unsupported_sources)}"
        )
    source_dfs = _load_sources(
        spark,
        inputs,
        {
            name: table
            for name, table in _SOURCES.items()
            if name not in client_list_dfs
        },
    )
    client_flags = coverage.client_register(source_dfs | client_list_dfs, TARGETS)
    return client_flags.selectExpr(
        "*", "train OR test AS trg", f"{' OR '.join(TARGETS)} AS is_target"
    )


def client_universe(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return every known client with a presence flag for each source."""
    source_aliases = {
        "geo": "geo",
        "trx": "trx",
        "dlg": "dialog",
        "train": "train",
        "test": "test",
        "submit": "scoring",
    }
    client_flags = coverage.client_register(_load_sources(spark, inputs, _SOURCES))
    return client_flags.selectExpr(
        "client_id",
        *(f"{source} AS in_{alias}" for source, alias in source_aliases.items()),
    )


def source_overlap(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Compute the pairwise client overlap across sources, label splits and buyer groups."""
    client_flags = _build_client_flags(spark, inputs).withColumnsRenamed(
        {"dlg": "dialog", "trg": "target"}
    )
    return coverage.overlap_matrix(
        client_flags,
        ["geo", "trx", "dialog", "train", "test", "target", "submit", *TARGETS],
    )


def file_client_overlap(
    spark: SparkSession,
    inputs: InputsOrFolder,
    *,
    sources: Sequence[str] = ("geo", "trx"),
    depth: int | None = None,
) -> DataFrame:
    """Count shared clients per file pair of an event source to detect clients spanning files or train/test splits.

    If ``depth`` is set, compare the directories at that depth instead of individual files.
    """

    def compute_overlap(source: str) -> DataFrame:
        paths = Inputs.of(inputs).locate(EVENT_SOURCES[source])
        return coverage.overlap_matrix_by_part(
            scan_clients_by_part(spark, paths, depth)
        )

    reports = run_concurrently(
        spark, *(partial(compute_overlap, source) for source in sources)
    )
    return union_tagged(dict(zip(sources, reports)), "source")


def missing_client_lists(
    spark: SparkSession, inputs: InputsOrFolder, output_dir: str | None = None
) -> DataFrame:
    """Write CSV lists of the known clients that are missing payments, geo events, dialogs or labels."""
    missing_clients = coverage.find_missing_clients(
        _build_client_flags(spark, inputs), [*EVENT_SOURCES, "trg"]
    )
    return Outputs(spark, output_dir).sink_csv(
        "missing_client_lists", missing_clients, partition_by="missing_from"
    )


def source_coverage_audit(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    client_lists: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count the clients missing from each source or set of sources, and how many are buyers or need scoring.

    Also writes each source's clients as CSV under ``source_clients``. Pass these lists to a later run
    in ``client_lists``, keyed by source name, to avoid scanning the event tables.
    """
    client_flags = materialize(_build_client_flags(spark, inputs, client_lists))
    source_clients = client_flags.unpivot(
        "client_id", [*EVENT_SOURCES, "trg", "submit"], "source", "present"
    ).filter("present")
    Outputs(spark, output_dir).sink_csv(
        "source_clients", source_clients.drop("present"), partition_by="source"
    )
    missing_source_sets = [
        ("trg",),
        *(
            sources
            for size in (1, 2, 3)
            for sources in combinations(("geo", "dlg", "trx"), size)
        ),
    ]
    cohorts = {
        "all": (),
        **{f"not_{'_'.join(sources)}": sources for sources in missing_source_sets},
    }
    return coverage.coverage_by_label(
        client_flags, cohorts, PURCHASE_LABELS, due="submit"
    )


def request_coverage_by_month(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count requests per report month and source that get monthly features, only half-year features, or none."""
    return coverage.request_coverage(
        load_requested_keys(spark, inputs), _load_sources(spark, inputs, EVENT_SOURCES)
    )


def source_volume_by_month(
    spark: SparkSession, inputs: InputsOrFolder, *, months: Months = FEATURE_MONTHS
) -> DataFrame:
    """Join each event source's row and client counts to the report calendar to reveal missing data loads."""
    source_dfs = _load_sources(spark, inputs, EVENT_SOURCES)
    events = union_tagged(
        {name: df.select("client_id", "event_time") for name, df in source_dfs.items()},
        "source",
    )
    client_event_counts = (
        assign_windows(events, MONTH, months)
        .groupBy("source", *CLIENT_MONTH_KEY)
        .count()
    )
    volumes = (
        client_event_counts.groupBy("report_next_end")
        .pivot("source", list(source_dfs))
        .agg(F.sum("count").alias("rows"), count("client_id").alias("clients"))
    )
    return (
        build_report_calendar(spark, months)
        .join(volumes, "report_next_end", "left")
        .fillna(0)
    )


def month_key_drift(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count the dialogs per report month that match a label under the current and the legacy join key.

    Older tables kept the day of month when shifting months, silently losing short months' dialogs; this measures the loss.
    """
    month_keys = event_report_month("event_time"), event_report_month(
        "event_time", snap=False
    )
    dialog_counts = (
        load(spark, inputs, "dialogs")
        .filter("event_time IS NOT NULL")
        .groupBy("client_id", *month_keys)
        .count()
    )
    label_months = (
        load_raw_labels(spark, inputs)
        .groupBy("client_id")
        .agg(collect_set("mon").alias("months"))
    )
    return (
        dialog_counts.toDF(*CLIENT_MONTH_KEY, "legacy_key", "dialogs")
        .join(label_months, "client_id", "left")
        .groupBy("report_next_end")
        .agg(
            expr("sum(dialogs) AS dialog_count"),
            expr(
                "sum(if(array_contains(months, report_next_end), dialogs, 0)) AS labelled"
            ),
            expr(
                "sum(if(legacy_key != report_next_end, dialogs, 0)) AS legacy_misdated"
            ),
            expr(
                "sum(if(array_contains(months, legacy_key), dialogs, 0)) AS legacy_labelled"
            ),
        )
    )


def profile_sources(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Profile each raw table: row count, client count, null timestamps, date range and rows per client."""
    date_columns = dict.fromkeys(EVENT_SOURCES.values(), "event_time") | dict.fromkeys(
        LABEL_TABLES, "mon"
    )
    tables = dict(zip(date_columns, load_all(spark, inputs, *date_columns)))
    profiles = {
        name: profile_table(df, col(date_columns[name]).cast("date"))
        for name, df in tables.items()
    }
    return union_tagged(profiles, "table_name")


def duplicate_keys(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Find duplicate client-month keys in tables where they should be unique, comparing dates as raw strings."""

    def select_keys(df: DataFrame, dataset_expr: str, date_column: str) -> DataFrame:
        return df.selectExpr(
            f"{dataset_expr} AS dataset",
            "client_id",
            f"string({date_column}) AS key_date",
        )

    train, test, requests, embeddings = load_all(
        spark, inputs, *LABEL_TABLES, "feature_requests", "seq_embeddings"
    )
    keys = union_all(
        [
            select_keys(train, "'train_targets'", "mon"),
            select_keys(test, "'test_targets'", "mon"),
            select_keys(requests, "'feature_requests'", "report_next_end"),
            select_keys(embeddings, "'seq_' || emb_kind", "report_next_end"),
        ]
    )
    return repeated_keys(keys.filter("key_date IS NOT NULL"), keys.columns)


def holdout_integrity_audit(
    spark: SparkSession, inputs: InputsOrFolder, *, strict: bool = False
) -> DataFrame:
    """Check that each holdout client is in one split, has valid dates with train labels, and has no test labels.

    If ``strict`` is set, raise ``ValueError`` when a client is in both the val and test holdout splits.
    """
    holdout, train, test = load_all(spark, inputs, "holdout_keys", *LABEL_TABLES)
    combined_keys = union_all(
        [
            holdout.select(
                "client_id", parse_date("report_next_end").alias("day"), "holdout"
            ),
            train.selectExpr("client_id", "date(mon) AS day", "true AS labelled"),
            test.selectExpr("client_id", "true AS tested"),
        ]
    )
    client_date_stats = combined_keys.groupBy("client_id", "day").agg(
        expr("count_if(holdout = 'val') AS val_rows"),
        expr("count_if(holdout = 'test') AS test_rows"),
        expr("count(labelled) > 0 AS labelled"),
        expr("count(tested) > 0 AS tested"),
    )
    client_stats = client_date_stats.groupBy("client_id").agg(
        expr("sum(val_rows) AS val_rows"),
        expr("sum(test_rows) AS test_rows"),
        expr("sum(if(day IS NULL, val_rows + test_rows, 0)) AS bad_dates"),
        expr("count_if(day IS NOT NULL AND NOT labelled) AS unlabelled_months"),
        expr("bool_or(tested) AS in_test_targets"),
    )
    in_both_splits = "val_rows > 0 AND test_rows > 0"
    if strict and (client := client_stats.filter(in_both_splits).first()):
        raise ValueError(
            f"Client {client['client_id']} is in both the val and the test list"
        )
    has_violation = (
        f"{in_both_splits} OR bad_dates > 0 OR unlabelled_months > 0 OR in_test_targets"
    )
    return client_stats.filter("val_rows + test_rows > 0").selectExpr(
        "*", f"NOT ({has_violation}) AS clean"
    )


def validate_inputs(
    spark: SparkSession, inputs: InputsOrFolder, output_dir: str | None = None
) -> DataFrame:
    """Write valid events and embeddings to ``valid/<table>`` and invalid ones to ``quarantine/<table>``.

    All schemas are validated before anything is written. Returns written row and client counts per table and verdict.
    """
    validators = {
        "trx_events": partial(
            validation.check_payments, inflation=load_inflation_factors(spark, inputs)
        ),
        "geo_events": validation.check_geo_events,
        "dialogs": validation.check_dialogs,
        "seq_embeddings": validation.check_sequence_embeddings,
    }
    outputs = Outputs(spark, output_dir)

    def validate_and_write(table: str, df: DataFrame) -> DataFrame:
        valid_df, rejected_df = outputs.publish_checked(
            f"valid/{table}", validators[table](df), table
        )
        written_df = valid_df.withColumn("verdict", lit("ok")).unionByName(rejected_df)
        return written_df.selectExpr(f"'{table}' AS table_name", "verdict", "client_id")

    write_tasks = [
        partial(validate_and_write, *args)
        for args in zip(validators, load_all(spark, inputs, *validators, extras=True))
    ]
    count_exprs = expr("count(*) AS row_count"), expr(
        "count(DISTINCT client_id) AS client_count"
    )
    return (
        union_all(run_concurrently(spark, *write_tasks))
        .groupBy("table_name", "verdict")
        .agg(*count_exprs)
    )


def scoring_snapshot(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return each scoring client's prediction month with a summary of their prior activity in every source."""
    labels = load_raw_labels(spark, inputs)
    event_dfs = _load_sources(spark, inputs, EVENT_SOURCES)
    source_dfs = {
        name: df.select("client_id", "event_time") for name, df in event_dfs.items()
    }
    source_dfs["label"] = merge_labels(labels).selectExpr(
        "client_id",
        "CAST(mon AS timestamp_ntz) AS event_time",
        f"{' + '.join(TARGETS)} AS bought",
    )
    monthly_activity = (
        union_tagged(source_dfs, "source")
        .groupBy("client_id", "source", last_day("event_time").alias("month"))
        .agg(
            expr("count(*) AS events"),
            expr("max(event_time) AS latest"),
            expr("sum(bought) AS bought"),
        )
    )
    is_prior_month = "month < report_next_end"
    last_purchase_month = expr(
        f"max(month) FILTER (WHERE {is_prior_month} AND bought > 0)"
    )
    client_activity = scoring_keys(load(spark, inputs, "scoring_clients"), labels).join(
        monthly_activity, "client_id", "left"
    )
    return client_activity.groupBy(*CLIENT_MONTH_KEY).agg(
        expr(f"count_if({is_prior_month} AND source = 'label') AS label_months"),
        expr(f"sum(if({is_prior_month} AND bought > 0, bought, 0)) AS purchases"),
        zeroifnull(days_between(last_purchase_month, "report_next_end")).alias(
            "days_last_buy"
        ),
        *(
            expr(
                f"sum(if({is_prior_month} AND source = '{name}', events, 0)) AS {name}_cnt"
            )
            for name in event_dfs
        ),
        *(
            expr(
                f"max(if({is_prior_month} AND source = '{name}', latest, NULL)) AS last_{name}_time"
            )
            for name in event_dfs
        ),
    )
