"""Test that job aggregations and joins scale shuffle partitions with row count, even if the session default is one."""

import re
from datetime import datetime

import pytest

from monthwise.operators.skew import HOT_KEY_SETTING, PARTITION_ROWS_SETTING
from monthwise.plans import geo, modelling
from monthwise.session import get_shuffle_partitions, small_tasks
from monthwise.sources.tables import Table
from monthwise.streaming import jobs
from tests.awkward_tables import write_edge_case_tables, write_table
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write enough events, requests and labels to require multiple partitions. One client has half of the events."""
    input_dir = write_edge_case_tables(tmp_path_factory.mktemp("several_partitions"))
    clients = ["roamer", *(f"client {n}" for n in range(79))]
    tables = {
        "geo_events": [
            (clients[n % 2 * n % 80], datetime(2022, 5, 9), n % 4, n % 5, n)
            for n in range(250)
        ],
        "feature_requests": [(client, "2022-06-30") for client in clients],
        "train_targets": [
            (client, "2022-05-31", 1, 0, 0, 0) for client in clients[:40]
        ],
        "test_targets": [
            (client, "2022-05-31", 0, 1, 0, 0) for client in clients[40:50]
        ],
    }
    for table_name, records in tables.items():
        write_table(input_dir / f"{table_name}.parquet", table_name, records)
    return input_dir


@pytest.fixture
def session(spark):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", 1)
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    test_session.conf.set(HOT_KEY_SETTING, 60)
    test_session.conf.set(PARTITION_ROWS_SETTING, 100)
    return test_session


@pytest.fixture
def partitions(session, monkeypatch):
    """Collect the partition counts of planner-inserted shuffles in every DataFrame the session publishes."""
    partition_counts = set()
    original_write = Table._write

    def spy_write(table, df):
        if df.sparkSession is session:
            partition_counts.update(
                map(
                    int,
                    re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", get_physical_plan(df)),
                )
            )
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", spy_write)
    return partition_counts


def test_session_config_is_restored_when_last_context_exits(session):
    original_conf = session.conf.getAll
    first_context = small_tasks(session, 9)
    second_context = small_tasks(session, 5)
    first_context.__enter__()
    with pytest.raises(KeyError), second_context:
        first_context.__exit__(None, None, None)
        assert get_shuffle_partitions(session) == 9
        raise KeyError
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "run",
    [geo.geo_client_cell_shares, geo.geo_client_top_cell],
    ids=lambda job: job.__name__,
)
def test_skewed_visit_counts_scale_shuffle_partitions(session, inputs, partitions, run):
    run(session, inputs)
    assert partitions == {3}


def test_legacy_client_features_scale_shuffle_partitions(session, inputs, partitions):
    geo.geo_client_features_legacy(session, inputs)
    assert partitions == {3}


def test_client_features_scale_shuffle_partitions(session, inputs, partitions):
    geo.geo_client_features(session, inputs)
    assert partitions == {3}


def test_feature_block_joins_scale_shuffle_partitions(session, inputs, partitions):
    modelling.model_input_table(session, inputs)
    # Each of the 80 requests produces a wide row, which counts as five rows for partition sizing.
    assert partitions == {4}


def test_cell_aggregations_scale_shuffle_partitions(session, inputs, partitions):
    geo.geo_cell_month_stats(session, inputs)
    assert partitions == {3}


def test_streaming_profile_rebuilds_scale_shuffle_partitions(
    session, inputs, partitions, tmp_path
):
    jobs.stream_client_modal_cell(session, inputs, str(tmp_path))
    assert partitions == {3}
