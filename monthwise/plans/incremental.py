"""Tables that are updated incrementally, one delivery (input batch) at a time.

Every write is atomic and recorded under its delivery's name (see ``sources.tables``), so a delivery that
is replayed, or retried after a failure at any point, is applied exactly once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from monthwise.functions.dates import month_index
from monthwise.functions.vectors import is_valid_vector
from monthwise.months import CLIENT_MONTH_KEY, Months, month_name, month_number
from monthwise.operators import increments, trajectories
from monthwise.operators.labels import merge_labels
from monthwise.operators.moments import group_vector_variance
from monthwise.operators.relational import filter_rows, union_all
from monthwise.operators.skew import filter_by_keys, scaled_shuffle_partitions
from monthwise.operators.windows import MONTH, filter_to_window_range
from monthwise.plans.common import (
    HISTORY_MONTHS,
    LABEL_TABLES,
    load_raw_labels,
    with_report_month,
)
from monthwise.session import materialize
from monthwise.sources.deliveries import DeliveryLog
from monthwise.sources.files import Files
from monthwise.sources.readers import InputsOrFolder, load
from monthwise.sources.schemas import DIALOG_DIM, TARGETS
from monthwise.sources.tables import Outputs

# Append-only tables are compacted infrequently, just to limit their file count.
_APPENDS_PER_MERGE = 64


class LabelStore:
    """Label table with one row per client-month, partitioned by month and updated by upsert."""

    def __init__(self, outputs: Outputs) -> None:
        self.table = outputs.table(
            "labels", partition_by="mon", keys=["client_id", "mon"]
        )

    def start(self, labels: DataFrame) -> None:
        """Run the initial label load, unless it has already been applied."""
        initial_labels = merge_labels(labels).withColumn("outcome", lit("untouched"))
        self.table.replace_partitions(initial_labels, "start")

    def deliver(self, labels: DataFrame, delivery: str) -> None:
        """Upsert whole rows by client-month; ``outcome`` records whether each was inserted, confirmed or updated."""
        if self.table.holds(delivery):
            return
        targets_expr = f"array({', '.join(TARGETS)})"
        outcome_expr = f"""CASE WHEN known IS NULL THEN 'inserted'
            WHEN known = {targets_expr} THEN 'confirmed' ELSE 'updated' END AS outcome"""
        incoming = materialize(merge_labels(labels))
        months = incoming.agg(collect_set("mon")).first()[0]
        existing = filter_rows(self.table.read(), mon=months).selectExpr(
            "client_id", "mon", f"{targets_expr} AS known"
        )
        updates = incoming.join(existing, ["client_id", "mon"], "left").selectExpr(
            *incoming.columns, outcome_expr
        )
        self.table.upsert(updates, delivery)


class HistoryStore:
    """Cumulative purchase-history features, partitioned by report month and extended with each month of labels.

    A state table holds the purchases and each client's first month, a small fraction of all labels.
    """

    def __init__(self, outputs: Outputs) -> None:
        self.table = outputs.table("running_history", partition_by="report_next_end")
        self._labels = outputs.table("running_history_labels")

    def deliver(self, labels: DataFrame) -> None:
        """Append report months through the month after the latest label.

        Existing partitions are immutable. Late-arriving labels still count toward every month appended afterwards.
        """
        previous_state = [self._labels.read()] if self._labels.exists() else []
        history_labels = self._labels.replace(
            increments.select_history_labels(union_all([labels, *previous_state]))
        )
        first_month = history_labels.agg(F.min("mon")).first()[0]
        last_month = labels.agg(F.max("mon")).first()[0]
        if last_month is None:
            self.table.create_if_missing(
                increments.running_history(history_labels, HISTORY_MONTHS).schema
            )
            return
        stored_months = self.table.partitions()
        high_watermark = month_number(
            max(stored_months)[:7] if stored_months else first_month
        )
        if month_number(last_month) >= high_watermark:
            months = Months(
                month_name(high_watermark + 1), month_name(month_number(last_month) + 1)
            )
            self.table.replace_partitions(
                increments.running_history(history_labels, months)
            )


class GeoProfileStore:
    """Six-month geo profiles, partitioned by report month and recomputed for late-arriving events.

    A state table holds event counts per client, month and cell, from which any profile can be rebuilt.
    ``columns`` are SQL expressions over ``operators.geo.visit_profile``.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str = "geo_profiles",
        level: int = 4,
        columns: Sequence[str] = (
            "ftime_cnt",
            "ftime_nunique",
            "ftime_mode",
            "nvl(month_cnt, 0) AS month_cnt",
        ),
        merge_after: int = 1,
    ) -> None:
        self.table = outputs.table(
            f"{name}/table",
            partition_by="report_next_end",
            keys=CLIENT_MONTH_KEY,
            merge_after=merge_after,
        )
        self._counts = outputs.table(
            f"{name}/counts", partition_by="month", merge_after=_APPENDS_PER_MERGE
        )
        self._level = level
        self._columns = columns

    def deliver(self, events: DataFrame, delivery: str) -> None:
        """Count the incoming events and upsert the client-months whose six-month window contains any of them."""
        if self.table.holds(delivery):
            return
        with scaled_shuffle_partitions(events.sparkSession, events.count()):
            incoming_counts = materialize(
                increments.count_cell_months(events, self._level)
            )
            self._counts.append(incoming_counts, delivery)
        first_month, last_month = incoming_counts.agg(
            F.min("month"), F.max("month")
        ).first()
        counts = self._counts.read()
        # Streaming micro-batches use a different SparkSession from the one that reads the stored counts.
        with scaled_shuffle_partitions(counts.sparkSession, counts.count()):
            profiles = increments.recompute_affected_profiles(
                counts, incoming_counts, first_month, last_month, self._level
            )
            self.table.upsert(
                profiles.selectExpr(*CLIENT_MONTH_KEY, *self._columns), delivery
            )


class DialogPathStore:
    """Per-client paths in dialog embedding space. A late-arriving dialog can change any part of a path.

    Stores the dialogs partitioned by month, plus one path segment per client-month. A delivery recomputes only
    the affected segments, then combines them with those clients' unchanged segments.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str = "dialog_paths",
        dim: int = DIALOG_DIM,
        merge_after: int = 1,
    ) -> None:
        self.table = outputs.table(
            f"{name}/table", keys=["client_id"], merge_after=merge_after
        )
        self._dialogs = outputs.table(
            f"{name}/dialogs",
            partition_by="report_next_end",
            merge_after=_APPENDS_PER_MERGE,
        )
        self._segments = outputs.table(
            f"{name}/segments", keys=CLIENT_MONTH_KEY, merge_after=merge_after
        )
        self._dim = dim

    def deliver(self, dialogs: DataFrame, delivery: str) -> None:
        """Append already validated dialogs and upsert the affected clients' paths."""
        if self.table.holds(delivery):
            return
        incoming = materialize(with_report_month(dialogs))
        self._dialogs.append(incoming, delivery)
        months = incoming.agg(collect_set("report_next_end")).first()[0]
        affected_dialogs = materialize(
            filter_by_keys(
                filter_rows(self._dialogs.read(), report_next_end=months),
                incoming,
                CLIENT_MONTH_KEY,
            )
        )
        self._segments.upsert(
            trajectories.path_segments(affected_dialogs, CLIENT_MONTH_KEY, self._dim),
            delivery,
        )
        segments = filter_by_keys(self._segments.read(), incoming, ["client_id"])
        paths = trajectories.join_segments(segments, ["client_id"], self._dim)
        self.table.upsert(paths.withColumnRenamed("members", "dialog_count"), delivery)


class DialogBackfill:
    """Backfill of monthly dialog summaries, partitioned by report month and processed oldest first.

    Each written month gets a marker file in the table's ``_complete`` directory. Months without one are rewritten.
    """

    def __init__(
        self, dialogs: DataFrame, outputs: Outputs, dim: int = DIALOG_DIM
    ) -> None:
        self.table = outputs.table("dialog_months", partition_by="report_next_end")
        self._marks = Files(outputs.spark, f"{self.table.path}/_complete")
        self._dialogs = with_report_month(dialogs)
        self._dim = dim
        self._months = sorted(
            self._dialogs.agg(collect_set(month_index("report_next_end"))).first()[0]
        )
        self.table.create_if_missing(self._summaries(self._dialogs).schema)

    def missing_months(self) -> list[str]:
        """Return the report months that have dialogs but no completion marker."""
        completed_months = self._marks.names("????-??")
        return [
            month
            for month in map(month_name, self._months)
            if month not in completed_months
        ]

    def run(self, limit: int | None = None) -> None:
        """Backfill up to ``limit`` missing months in a single scan restricted to their date range."""
        if pending_months := self.missing_months()[:limit]:
            dialogs_in_range = filter_to_window_range(
                self._dialogs, Months(pending_months[0], pending_months[-1]), MONTH
            )
            pending_dialogs = dialogs_in_range.filter(
                month_index("report_next_end").isin(
                    [month_number(month) for month in pending_months]
                )
            )
            self.table.replace_partitions(self._summaries(pending_dialogs))
            for month in pending_months:
                self._marks.write_text(month, "")

    def _summaries(self, dialogs: DataFrame) -> DataFrame:
        embedding_stats = group_vector_variance(
            dialogs.filter(is_valid_vector("embedding", self._dim)),
            CLIENT_MONTH_KEY,
            "embedding",
            self._dim,
        )
        return embedding_stats.selectExpr(
            *CLIENT_MONTH_KEY,
            "members AS dialog_count",
            "sum_embedding",
            "embedding_variance",
        )


def upsert_targets(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Initialize the table with the train labels, upsert the test labels as a later delivery, and return it.

    For each subsequent delivery, point ``test_targets`` at its files. A delivery is identified by its files unless
    it is named explicitly; reusing a name for different files is an error.
    """
    outputs = Outputs(spark, output_dir)
    store = LabelStore(outputs)
    delivery_log = DeliveryLog(outputs.table("deliveries/labels"))
    train, test = (load_raw_labels(spark, inputs, table) for table in LABEL_TABLES)
    store.start(train)
    store.deliver(test, delivery_log.admit(test, delivery))
    return store.table.read()


def refresh_geo_after_late_events(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    delivery: str | None = None,
) -> DataFrame:
    """Apply geo events, however late they arrive, to the stored six-month profiles and return the table.

    The events form one delivery. For each subsequent delivery, point ``geo_events`` at its files. A delivery is
    identified by its files unless it is named explicitly; reusing a name for different files is an error.
    """
    outputs = Outputs(spark, output_dir)
    store = GeoProfileStore(outputs)
    delivery_log = DeliveryLog(outputs.table("deliveries/geo_profiles"))
    events = load(spark, inputs, "geo_events")
    store.deliver(events, delivery_log.admit(events, delivery))
    return store.table.read()


def append_history_month(
    spark: SparkSession, inputs: InputsOrFolder, output_dir: str | None = None
) -> DataFrame:
    """Update the stored history features with all but the latest month of labels, then append the latest month."""
    store = HistoryStore(Outputs(spark, output_dir))
    labels = load_raw_labels(spark, inputs)
    is_latest_month = col("mon") == lit(labels.agg(F.max("mon")).first()[0])
    store.deliver(labels.filter(~is_latest_month))
    store.deliver(labels.filter(is_latest_month))
    return store.table.read()


def backfill_dialog_months(
    spark: SparkSession,
    inputs: InputsOrFolder,
    output_dir: str | None = None,
    *,
    passes: int = 2,
    dim: int = DIALOG_DIM,
) -> DataFrame:
    """Backfill missing monthly dialog summaries and return the stored table.

    The months are split across ``passes``. Each pass processes its batch and the next resumes from the
    completion markers, exactly as a restart does, so a failure loses at most one pass of work.
    """
    backfill = DialogBackfill(
        load(spark, inputs, "dialogs"), Outputs(spark, output_dir), dim
    )
    for remaining_passes in range(passes, 0, -1):
        backfill.run(limit=math.ceil(len(backfill.missing_months()) / remaining_passes))
    return backfill.table.read()
