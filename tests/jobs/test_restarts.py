"""Test that incremental tables and streams produce the same results regardless of input batching or failure point."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count

import pytest

from monthwise.plans import incremental, incremental_sql
from monthwise.plans.common import load_raw_labels
from monthwise.sources.files import Files
from monthwise.sources.readers import Inputs, load
from monthwise.sources.schemas import SchemaError
from monthwise.sources.tables import Outputs
from monthwise.streaming import jobs
from monthwise.streaming.runtime import Pace
from tests.awkward_tables import write_table
from tests.support import assert_same_rows, only_on, get_single_row, rows

JANUARY, FEBRUARY, MARCH = (datetime(2022, month, 9) for month in (1, 2, 3))


@pytest.fixture
def stopping(monkeypatch, tmp_path):
    """Return a context manager that injects a failure just before or after the test's nth manifest or marker write."""
    original_write_text = Files.write_text

    @contextmanager
    def inject_failure(at: int, after: bool = False):
        write_counter = count(1)

        def failing_write_text(files, name, text):
            should_fail = (
                files._folder.startswith(str(tmp_path)) and next(write_counter) == at
            )
            if after or not should_fail:
                original_write_text(files, name, text)
            if should_fail:
                raise OSError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up stop"
        ):
            patch.setattr(Files, "write_text", failing_write_text)
            yield

    return inject_failure


@pytest.fixture
def land(tmp_path):
    """Puts one more file of rows in a table's landing folder, where it appears all at once."""
    file_counter = count()

    def write_landing_file(table_name: str, *records: tuple):
        staging_path = tmp_path / f"{table_name}.parquet" / ".arriving"
        write_table(staging_path, table_name, records)
        staging_path.rename(staging_path.with_name(f"{next(file_counter)}.parquet"))

    return write_landing_file


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that runs a streaming job over all available files, one file per micro-batch."""
    return lambda job, **options: job(
        spark, tmp_path, str(tmp_path / "out"), pace=Pace(files_per_batch=1), **options
    )


@only_on("awkward")
@pytest.mark.parametrize("at", [2, 3, 4])
def test_label_upsert_is_idempotent_after_failure(dataset, stopping, tmp_path, at):
    args = dataset.spark, dataset.folder, str(tmp_path)
    with stopping(at):
        incremental.upsert_targets(*args)
    for _ in range(2):
        assert_same_rows(
            incremental.upsert_targets(*args).toArrow(),
            dataset.sql(incremental_sql.UPSERT_TARGETS),
        )


@only_on("awkward")
@pytest.mark.parametrize("at", [1, 2])
def test_history_appends_without_rewriting_earlier_months(
    dataset, stopping, tmp_path, at
):
    store = incremental.HistoryStore(Outputs(dataset.spark, tmp_path))
    labels_df = load_raw_labels(dataset.spark, dataset.folder)
    store.deliver(labels_df.filter("mon < '2022-03-01'"))
    initial_dirs = store.table.folders()
    with stopping(at):
        store.deliver(labels_df.filter("mon = '2022-03-31'"))
    for predicate in (
        "= '2022-03-31'",
        "= '2022-03-31'",
        "BETWEEN '2022-04-01' AND '2022-09-01'",
        "> '2022-09-01'",
    ):
        store.deliver(labels_df.filter(f"mon {predicate}"))
    assert_same_rows(
        store.table.read().toArrow(), dataset.sql(incremental_sql.APPEND_HISTORY_MONTH)
    )
    assert set(initial_dirs) < set(store.table.folders())


@only_on("awkward")
@pytest.mark.parametrize("at", [2, 5])
def test_backfill_resumes_from_first_incomplete_month(dataset, stopping, tmp_path, at):
    args = dataset.spark, dataset.folder, str(tmp_path)
    with stopping(at):
        incremental.backfill_dialog_months(*args)
    resumed_df = incremental.backfill_dialog_months(*args)
    assert_same_rows(
        resumed_df.toArrow(), dataset.sql(incremental_sql.BACKFILL_DIALOG_MONTHS)
    )
    assert (
        incremental.backfill_dialog_months(*args).inputFiles()
        == resumed_df.inputFiles()
    )


@pytest.mark.parametrize("at", [1, 2, 3])
def test_late_events_rewrite_only_affected_months(
    frame, strained, stopping, tmp_path, at
):
    schema = "client_id string, event_time timestamp_ntz, geohash_4 bigint"
    store = incremental.GeoProfileStore(Outputs(strained, tmp_path))
    store.deliver(frame(schema, ("a", MARCH, 5), ("b", MARCH, 5)), "first")
    initial_dirs = set(store.table.folders())
    late_df = frame(schema, ("a", JANUARY, 7), ("a", JANUARY, 7), ("a", None, 1))
    with stopping(at):
        store.deliver(late_df, "late")
    for _ in range(2):
        store.deliver(late_df, "late")
    april_df = (
        store.table.read()
        .filter("report_next_end = '2022-04-30'")
        .drop("report_next_end")
    )
    assert rows(april_df) == [("a", 3, 2, 7, 1), ("b", 1, 1, 5, 1)]
    assert {
        path for path in store.table.folders() if path.endswith(("08-31", "09-30"))
    } < initial_dirs


def test_geo_deliveries_are_deduplicated_by_name(spark, land, tmp_path):
    land("geo_events", ("a", MARCH, 5))
    for delivery in ("monday", "monday", "tuesday"):
        result_df = incremental.refresh_geo_after_late_events(
            spark, tmp_path, str(tmp_path / "out"), delivery=delivery
        )
    assert rows(result_df, "ftime_cnt") == [(2,)] * 6


def test_unnamed_deliveries_are_deduplicated_by_input_files(spark, tmp_path):
    def ingest(*names: str, delivery: str | None = None):
        inputs = Inputs(
            "unused", {"geo_events": [f"{tmp_path}/{name}.parquet" for name in names]}
        )
        result_df = incremental.refresh_geo_after_late_events(
            spark, inputs, str(tmp_path / "out"), delivery=delivery
        )
        return rows(result_df.filter("month_cnt > 0"), "client_id", "ftime_cnt")

    for name in ("a", "b b", "c", "d"):
        write_table(tmp_path / f"{name}.parquet", "geo_events", [(name, MARCH, 5)])
    ingest("a")
    assert ingest("b b") == ingest("b b") == ingest("a") == [("a", 1), ("b b", 1)]
    with pytest.raises(ValueError, match="a.parquet came with an earlier delivery"):
        ingest("a", "c")
    assert len(ingest("c", delivery="monday")) == 3
    with pytest.raises(ValueError, match="monday had other files"):
        ingest("d", delivery="monday")


def test_late_labels_are_included_in_subsequently_appended_months(
    frame, strained, tmp_path
):
    def create_labels(*records):
        schema = "client_id string, mon date, target_1 int, target_2 int, target_3 int, target_4 int"
        return frame(
            schema, *((client, mon, target, 0, 0, 0) for client, mon, target in records)
        )

    january = date(2022, 1, 31)
    february = date(2022, 2, 28)
    march = date(2022, 3, 31)
    on_time_rows = [("a", january, 0), ("a", february, 0)]
    late_rows = [("a", january, 1), ("b", january, 1)]
    incremental_store, bulk_store = (
        incremental.HistoryStore(Outputs(strained, tmp_path / name)) for name in "xy"
    )
    for delivery in (on_time_rows, late_rows, late_rows, [("a", march, 0)]):
        incremental_store.deliver(create_labels(*delivery))
    bulk_store.deliver(create_labels(*on_time_rows, *late_rows, ("a", march, 0)))
    actual_df, expected_df = (
        store.table.read().filter("report_next_end = '2022-04-30'")
        for store in (incremental_store, bulk_store)
    )
    assert rows(actual_df) == rows(expected_df)
    assert rows(actual_df, "client_id", "sum_target_1_by_all_period") == [
        ("a", 1),
        ("b", 1),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_visitors_are_deduplicated_across_batches_and_restarts(
    land, catch_up, stopping, after
):
    visit = ("a", JANUARY, 1, None, None)
    land("geo_events", visit, visit, ("a", None, 1, 1, 1))
    land("geo_events", visit, ("b", JANUARY, 1, None, None))
    with stopping(2, after):
        catch_up(jobs.stream_cell_traffic)
    land("geo_events", ("b", JANUARY, 1, None, None))
    assert rows(catch_up(jobs.stream_cell_traffic)) == [(4, date(2022, 2, 28), 1, 5, 2)]


def test_streamed_payments_are_appended_by_month_or_quarantined(
    spark, land, catch_up, tmp_path
):
    land("inflation", (2022, 1, 2.0))
    payment = ("a", JANUARY, 3.0, 1, 1, 14.0)
    land("trx_events", payment, ("a", MARCH, 1.0), ("a", None, 1.0))
    catch_up(jobs.stream_normalize_transactions)
    land("trx_events", payment)
    assert (
        rows(catch_up(jobs.stream_normalize_transactions))
        == [("a", JANUARY, 3, 14, 420)] * 2
    )
    output_dir = tmp_path / "out" / "normalized_payments"
    assert (output_dir / "table" / "event_month=2022-01-31").is_dir()
    assert rows(spark.read.parquet(str(output_dir / "quarantine")), "verdict") == [
        ("no_factor",),
        ("no_time",),
    ]


def test_late_batch_updates_modal_cell(land, catch_up):
    land("geo_events", ("a", MARCH, None, None, 3))
    catch_up(jobs.stream_client_modal_cell)
    land("geo_events", *[("a", JANUARY, None, None, 9)] * 3)
    cells_df = catch_up(jobs.stream_client_modal_cell).selectExpr(
        "month(report_next_end)", "mode_cell", "prc_visit"
    )
    assert rows(cells_df) == [
        (2, 9, 1),
        (3, 9, 1),
        *((month, 9, 0.75) for month in range(4, 8)),
        (8, 3, 1),
        (9, 3, 1),
    ]


def test_label_deduplication_preserves_purchases(land, catch_up):
    land(
        "train_targets",
        ("a", "2022-02-28", 1, 0, 0, 0),
        ("a", "2022-05-31", 0, 0, 0, 0),
    )
    land(
        "train_targets",
        ("a", "2022-02-28", 0, 0, 0, 0),
        ("a", "2022-05-31", 1, 1, 0, 0),
    )
    land("test_targets", ("a", "2022-02-28", 1, 0, 0, 0))
    february = date(2022, 2, 28)
    may = date(2022, 5, 31)
    assert rows(catch_up(jobs.stream_label_totals)) == [
        (february, 1, 1, 0, 0, 0, 1),
        (may, 1, 1, 1, 0, 0, 1),
    ]
    assert rows(catch_up(jobs.stream_purchase_profile)) == [
        ("a", 2, may, 2, 1, 0, 0, february, may, 2)
    ]


def test_sentiment_statistics_aggregate_across_batches(spark, land, catch_up, tmp_path):
    land("dialog_topics", ("topic", "", "", [1, 0], [0, 1], [1, 1]))
    land("dialogs", ("a", JANUARY, [2, 0]), ("a", JANUARY, [1]))
    land("dialogs", ("a", JANUARY, [0, 0]))
    row = get_single_row(catch_up(jobs.stream_dialog_sentiment, dim=2))
    assert (row["dialog_count"], row["mean_positive_emb"], row["std_negative_emb"]) == (
        2,
        0.5,
        0,
    )
    assert row["std_positive_emb"] == pytest.approx(0.5**0.5)
    assert (
        spark.read.parquet(
            str(tmp_path / "out" / "dialog_sentiment" / "quarantine")
        ).count()
        == 1
    )


def test_dialog_path_orders_late_dialogs_by_event_time(land, catch_up, stopping):
    land("dialogs", ("a", JANUARY, [0]), ("a", MARCH, [1]), ("b", MARCH, [1]))
    land("dialogs", ("a", FEBRUARY, [5]), ("a", MARCH, [0]))
    with stopping(5):
        catch_up(jobs.stream_dialog_path, dim=1)
    paths_df = catch_up(jobs.stream_dialog_path, dim=1)
    assert rows(paths_df) == [
        ("a", 4, JANUARY, MARCH, 11, 11 / 3),
        ("b", 1, MARCH, MARCH, 0, None),
    ]


def test_dialogs_and_labels_join_regardless_of_arrival_order(land, catch_up):
    land(
        "dialogs",
        ("dialog_first", JANUARY),
        ("dialog_first", JANUARY),
        ("unlabelled", JANUARY),
    )
    land("train_targets", ("label_first", "2022-02-28", 1, 0, 0, 0))
    land("test_targets")
    assert catch_up(jobs.stream_dialog_label_join).isEmpty()
    land("dialogs", ("label_first", JANUARY))
    land(
        "test_targets",
        ("dialog_first", "2022-02-28", 0, 0, 0, 0),
        ("dialog_first", "2022-02-28", 1, 0, 0, 0),
    )
    joined_df = catch_up(jobs.stream_dialog_label_join)
    assert rows(joined_df, "client_id", "dialog_count", "target_1") == [
        ("dialog_first", 2, 1),
        ("label_first", 1, 1),
    ]


@pytest.mark.parametrize(
    "stream", [jobs.stream_cell_traffic, jobs.stream_client_modal_cell]
)
def test_stream_accepts_empty_source_but_rejects_invalid_schema(
    catch_up, tmp_path, stream
):
    (tmp_path / "geo_events.parquet").mkdir()
    assert catch_up(stream).isEmpty()
    write_table(
        tmp_path / "geo_events.parquet" / "stray.parquet", "scoring_clients", [("a",)]
    )
    with pytest.raises(SchemaError, match="event_time is missing"):
        catch_up(stream)


def test_stream_supports_single_file_sources(spark, awkward_folder, tmp_path):
    coverage_df = jobs.stream_client_coverage(spark, awkward_folder, str(tmp_path))
    totals = coverage_df.selectExpr(
        "sum(geo_rows)", "sum(trx_rows)", "sum(dialog_rows)"
    ).first()
    tables = ("geo_events", "trx_events", "dialogs")
    assert list(totals) == [
        load(spark, awkward_folder, table).count() for table in tables
    ]


def test_processing_time_trigger_runs_until_stopped(spark, land, tmp_path):
    session = spark.newSession()
    table = Outputs(session, tmp_path / "out").table("label_totals/table")
    land("train_targets", ("a", "2022-02-28", 1, 0, 0, 0))
    land("test_targets")

    def wait_for_batch(batch_name: str):
        deadline = time.monotonic() + 180
        while not table.holds(batch_name):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(every="1 second")
        future = pool.submit(
            jobs.stream_label_totals, session, tmp_path, tmp_path / "out", pace=trigger
        )
        try:
            wait_for_batch("batch_0")
            land("test_targets", ("b", "2022-02-28", 1, 0, 0, 0))
            wait_for_batch("batch_1")
        finally:
            for query in session.streams.active:
                query.stop()
    assert rows(future.result(), "sum_target_1") == [(2,)]


def test_stream_reads_date_typed_month_column(spark, catch_up, tmp_path):
    target_columns = ", ".join(f"1 AS target_{product}" for product in range(1, 5))
    for table in ("train_targets", "test_targets"):
        labels_df = spark.sql(
            f"SELECT '{table}' AS client_id, DATE '2022-05-31' AS mon, {target_columns}"
        )
        labels_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert rows(catch_up(jobs.stream_label_totals))[0][:2] == (date(2022, 5, 31), 2)


def test_stream_rejects_published_table_as_source(
    spark, awkward_folder, catch_up, tmp_path
):
    Outputs(spark, tmp_path).sink_parquet(
        "geo_events.parquet", load(spark, awkward_folder, "geo_events")
    )
    with pytest.raises(ValueError, match="landing folder"):
        catch_up(jobs.stream_cell_traffic)
