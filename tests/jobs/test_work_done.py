"""Test that jobs do not score or shuffle more rows than necessary."""

from datetime import datetime

import pytest
from monthwise.operators import skew
from monthwise.plans import geo, modelling
from tests.awkward_tables import write_edge_case_tables, write_table
from tests.support import collect_stage_metrics, rows


@pytest.fixture
def folder(tmp_path):
    return write_edge_case_tables(tmp_path / "input")


@pytest.mark.parametrize("hot_rows", [60, 10**6], ids=["hot client", "no hot client"])
@pytest.mark.parametrize(
    "job",
    [geo.geo_client_features, geo.geo_halfyear_cell_enrichment],
    ids=lambda j: j.__name__,
)
def test_each_geo_event_is_shuffled_once(spark, folder, job, hot_rows):
    clients = [f"client {n % 50}" if n % 3 else "roamer" for n in range(610)]
    events = [
        (client, datetime(2022, 3 + n % 4, 9), n, n, n)
        for n, client in enumerate(clients)
    ]
    write_table(folder / "geo_events.parquet", "geo_events", events)
    write_table(
        folder / "feature_requests.parquet",
        "feature_requests",
        [(c, "2022-07-31") for c in set(clients)],
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(skew.HOT_KEY_SETTING, hot_rows)
    stages = collect_stage_metrics(session, lambda: job(session, folder).collect())
    shuffled_row_count = sum(
        stage.rows_shuffled for stage in stages if stage.rows_read == len(events)
    )
    assert len(events) <= shuffled_row_count <= len(events) + len(set(clients)) + 1


def test_embedding_classifier_trains_on_binary_packed_vectors(
    spark, folder, monkeypatch
):
    session = spark.newSession()
    original_fit_models = modelling.fit_models
    feature_dtypes = []

    def spy_fit_models(examples_df, *args, **kwargs):
        if examples_df.sparkSession is session:
            feature_dtypes.append(dict(examples_df.dtypes)["features"])
        return original_fit_models(examples_df, *args, **kwargs)

    monkeypatch.setattr(modelling, "fit_models", spy_fit_models)
    modelling.embedding_purchase_classifier(session, folder)
    assert feature_dtypes == ["binary"]
