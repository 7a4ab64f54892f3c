"""Tests for input readers, output table publishing, and the shared checkpoint directory."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from monthwise import session
from monthwise.sources import readers
from monthwise.sources.readers import Inputs
from monthwise.sources.schemas import SchemaError
from monthwise.sources.tables import Outputs
from tests.awkward_tables import write_table
from tests.support import get_physical_plan, rows

PARTITIONED_SCHEMA = "part int, k string, n int"


@pytest.fixture
def outputs(strained, tmp_path):
    return Outputs(strained, tmp_path)


def test_load_unions_files_from_multiple_directories(spark, tmp_path):
    for name in ("train/a", "train/b", "test/a"):
        write_table(tmp_path / f"{name}.parquet", "scoring_clients", [("same",)])
    inputs = Inputs("unused").using(
        scoring_clients=[str(tmp_path / "train"), str(tmp_path / "test")]
    )
    assert rows(readers.load(spark, inputs, "scoring_clients")) == [("same",)] * 3


def test_load_reports_all_schema_mismatches(spark, tmp_path):
    spark.sql("SELECT 1 AS client_id").write.parquet(
        str(tmp_path / "feature_requests.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="client_id is int, not string; column report_next_end is missing",
    ):
        readers.load(spark, tmp_path, "feature_requests")


def test_load_validates_schema_of_each_path(spark, awkward_folder):
    paths = [
        str(awkward_folder / f"{name}.parquet") for name in ("geo_events", "dialogs")
    ]
    with pytest.raises(SchemaError, match="geohash_4 is missing"):
        readers.load(spark, Inputs("unused", {"geo_events": paths}), "geo_events")


def test_scan_table_renames_columns_and_parses_dates(spark, tmp_path):
    spark.sql("SELECT explode(array('2022-05-31', 'NaT')) AS mon").write.parquet(
        str(tmp_path / "t")
    )
    df = readers.scan_table(
        spark, str(tmp_path / "t"), {"mon": "report_next_end"}, ["report_next_end"]
    )
    assert rows(df) == [(None,), (date(2022, 5, 31),)]


def test_scan_rate_table_maps_custom_csv_headers(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_text(
        "Mois,Année,note,cumulative_inflation\n3,2022,x,1.25\n", encoding="utf-8"
    )
    column_mapping = {"Année": "rate_year", "Mois": "rate_month"}
    assert rows(readers.scan_rate_table(spark, str(path), column_mapping)) == [
        (2022, 3, 1.25)
    ]
    with pytest.raises(SchemaError, match="rate_year, rate_month"):
        readers.scan_rate_table(spark, str(path))


def test_scan_csv_keys_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("report_next_end,client_id\n2022-05-31,a\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        readers.scan_csv_keys(spark, str(tmp_path / "keys.csv")).collect()


def test_csv_and_parquet_round_trips(frame, outputs):
    df = frame(
        "k string, day date, x double",
        ('a "b", c ', date(2022, 5, 31), 1 / 3),
        ("007", None, None),
    )
    assert rows(outputs.sink_csv("flat", df, codec="gzip")) == rows(df)
    parquet_df = outputs.sink_parquet(
        "t", df, codec="gzip", run_time=datetime(2024, 6, 1, 8, 30)
    )
    assert rows(parquet_df) == rows(df)
    assert all(
        "/t_20240601T083000/" in path and path.endswith(".gz.parquet")
        for path in parquet_df.inputFiles()
    )


def test_failed_write_preserves_previous_version(frame, outputs):
    table = outputs.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(frame("n bigint", (1,)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            outputs.spark.range(9).selectExpr(
                "if(id = 8, raise_error('made-up failure'), id) AS n"
            )
        )
    assert rows(table.read()) == [(1,)]
    assert rows(table.replace(frame("n bigint", (2,)))) == rows(table.read()) == [(2,)]
    assert Path(table.superseded()[0]).name == "version=000000001"


def test_readers_return_only_latest_committed_version(spark, frame, outputs):
    table = outputs.table("requests", partition_by="report_next_end")
    for client_id in ("replaced", "current"):
        table.replace(
            frame(
                "client_id string, report_next_end date", (client_id, date(2022, 5, 31))
            )
        )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn(
                "client_id", raise_error("made-up failure").cast("string")
            )
        )
    loaded_df = readers.load(
        spark, Inputs("unused", {"feature_requests": [table.path]}), "feature_requests"
    )
    assert (
        rows(loaded_df)
        == rows(readers.scan_table(spark, table.path))
        == [("current", date(2022, 5, 31))]
    )
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


@pytest.mark.parametrize("columns", [["client_id"], ["client_id", "report_next_end"]])
def test_csv_preserves_empty_and_multiline_ids(spark, frame, outputs, columns):
    ids = ["", "x\ny", "x\r\ny", '"', " # ", "\\"]
    df = frame(
        "client_id string, report_next_end string", *zip(ids, [None, *ids])
    ).select(*columns)
    assert rows(outputs.sink_csv("keys", df)) == rows(df)
    for path in (outputs.table("keys").path, *outputs.table("keys").folders()):
        assert rows(readers.scan_csv_keys(spark, path, df.schema.toDDL())) == rows(df)


def test_publish_checked_evaluates_input_once_for_output_and_quarantine(
    spark, frame, outputs
):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    for verdicts in (["ok", "late", "odd", "ok"], ["late"], ["ok"]):
        checked_df = frame("n int, verdict string", *enumerate(verdicts))
        outputs.publish_checked(
            "t", checked_df.mapInArrow(count_rows, checked_df.schema), "t"
        )
        assert rows(outputs.table("t").read()) == rows(
            checked_df.filter("verdict = 'ok'"), "n"
        )
        assert rows(outputs.table("quarantine/t").read()) == rows(
            checked_df.filter("verdict != 'ok'")
        )
    assert row_counter.value == 6


def test_append_is_idempotent_per_delivery(frame, outputs):
    table = outputs.table("t", partition_by="part")
    for delivery_name in ("x", "x", "x-1", "1-x"):
        table.append(frame(PARTITIONED_SCHEMA, (1, delivery_name, 0)), delivery_name)
    assert rows(table.read(), "k") == [("1-x",), ("x",), ("x-1",)]
    with pytest.raises(ValueError, match="delivery name"):
        table.append(frame(PARTITIONED_SCHEMA), "../x")


@pytest.mark.parametrize("merge_after", [1, 5])
def test_upsert_modifies_only_affected_partitions(frame, outputs, merge_after):
    table = outputs.table("t", partition_by="part", keys=["k"], merge_after=merge_after)
    table.upsert(
        frame(PARTITIONED_SCHEMA, (1, "a", 1), (2, "b", 1), (2, "c", 1)), "first"
    )
    unaffected_paths = [path for path in table.folders() if path.endswith("part=1")]
    table.upsert(frame(PARTITIONED_SCHEMA, (2, "b", None), (3, "d", 2)), "second")
    table.upsert(frame(PARTITIONED_SCHEMA, (2, "b", 1)), "first")
    assert rows(table.read()) == [(1, "a", 1), (2, "b", None), (2, "c", 1), (3, "d", 2)]
    assert [
        path for path in table.folders() if path.endswith("part=1")
    ] == unaffected_paths
    assert "PartitionFilters: [isnotnull(part" in get_physical_plan(
        table.read().filter("part = 2")
    )


def test_materialize_checkpoints_to_shared_dir(spark):
    checkpointed_df = session.materialize(spark.range(3))
    assert (
        session.get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
