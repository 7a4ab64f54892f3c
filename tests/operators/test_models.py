"""Tests for clustering, logistic models, the search index and the sequence encoder on small synthetic inputs."""

from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from monthwise.functions.matrices import to_arrow_array
from monthwise.models import (
    clusters,
    components,
    logistic,
    purchase_features,
    sequence_encoder,
)
from monthwise.models.clusters import fit_clusters
from monthwise.months import month_number
from monthwise.plans.common import (
    load_merged_labels,
    load_topic_vectors,
    load_valid_dialogs,
    load_normalized_payments,
)
from monthwise.session import materialize
from monthwise.sources.readers import load
from tests.support import assert_same_rows, get_single_row, rows

POINTS_SCHEMA = "kind string, n int, v array<double>"
CLIENT_MONTH_SCHEMA = "client_id string, report_next_end date"


def cluster(points, num_clusters):
    return fit_clusters(points, "v", "kind", 2, num_clusters, seed=1).assign(
        points, "v", "kind"
    )


def test_clusters_do_not_depend_on_partitioning(frame):
    points = frame(
        POINTS_SCHEMA,
        *(
            ("k", n, v)
            for n, v in enumerate(
                np.random.default_rng(1).normal(size=(60, 2)).tolist()
            )
        ),
    )
    assert_same_rows(
        cluster(points.coalesce(1), 3).toArrow(),
        cluster(points.repartition(3), 3).toArrow(),
    )


def test_one_cluster_per_distinct_point_when_fewer_than_k(frame):
    distinct_points = [[n, n * n / 10] for n in range(12)]
    points = frame(
        POINTS_SCHEMA, *(("few", 0, v) for v in distinct_points * 3), ("one", 0, [0, 0])
    ).coalesce(2)
    assignments = cluster(points, 13)
    assert rows(assignments.groupBy("kind", "cluster_id").count()) == [
        *(("few", n, 3) for n in range(12)),
        ("one", 0, 1),
    ]
    assert assignments.filter("centre_distance > 1e-12").isEmpty()


def test_identical_vectors_have_no_principal_components(frame):
    df = frame(
        "kind string, v array<float>",
        *[("same", [0.1, 0.7])] * 3,
        ("line", [0, 0]),
        ("line", [3, 4]),
    )
    variance_df = components.explained_variance(
        components.fit_pca(df, "v", "kind", 2, 2), "kind"
    )
    assert rows(variance_df) == [
        pytest.approx(("line", 1, 2, 12.5, 1, 1)),
        pytest.approx(("line", 2, 2, 0, 0, 1)),
    ]


def test_single_class_model_predicts_that_class(frame):
    train_df = frame(
        "features array<double>, always int, never int, unknown int", ([1], 1, 0, None)
    )
    models = logistic.fit_models(train_df, ["always", "never", "unknown"], ["x"], 0.01)
    test_df = frame("features array<double>", ([5],))
    assert get_single_row(logistic.score_rows(test_df, models, ["x"])) == {
        "always": 1,
        "never": 0,
        "unknown": 0,
    }
    with pytest.raises(ValueError, match="not those"):
        logistic.score_rows(test_df, models, ["y"])


@pytest.mark.parametrize("standardize", [True, False])
def test_weights_match_mllib_regardless_of_partitioning(frame, standardize):
    rng = np.random.default_rng(3)
    features = rng.standard_t(2, (200, 3)) * [1, 5, 0] + 2
    labels = np.int32(features[:, 0] + rng.logistic(size=200) > 4)
    train_df = frame(
        "features array<double>, label int", *zip(features.tolist(), labels)
    ).coalesce(1)
    weights, repartitioned_weights = (
        get_single_row(
            logistic.fit_models(df, ["label"], list("xyz"), 0.01, standardize)
        )["weights"]
        for df in (train_df, train_df.repartition(3))
    )
    assert repartitioned_weights == pytest.approx(weights, abs=1e-12)
    estimator = LogisticRegression(
        regParam=0.02, standardization=standardize, tol=1e-12
    )
    expected = estimator.fit(
        train_df.withColumn("features", array_to_vector("features"))
    ).coefficients
    assert weights == pytest.approx(expected.toArray(), abs=1e-5)


def generate_vectors(distribution: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    basis = rng.normal(size=(12, 768))
    noise = rng.normal(size=(count, 768))
    return {
        "clustered": basis[rng.integers(12, size=count)] + 0.3 * noise,
        "low rank": noise[:, :12] @ basis,
        "isotropic": noise,
        "copies and zeros": np.where(rng.random((count, 1)) < 0.4, basis[0], noise)
        * (noise[:, :1] > -1),
    }[distribution]


def test_clustering_raises_if_not_converged_within_max_passes(frame, monkeypatch):
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_clusters(
            frame("kind string, v array<double>", *(("a", [x]) for x in range(9))),
            "v",
            "kind",
            1,
            2,
            seed=1,
        )


def test_model_features_do_not_leak_data_from_report_month_onward(
    frame, strained, awkward_folder
):
    keys = frame(
        CLIENT_MONTH_SCHEMA,
        ("roamer", date(2022, 7, 31)),
        ("nobody", date(2022, 7, 31)),
    )
    source = strained, awkward_folder

    def build_features(cutoff: str):
        blocks = [
            purchase_features.history_block(
                load_merged_labels(*source).filter(f"mon < '{cutoff}'")
            ),
            purchase_features.build_payment_block(
                load_normalized_payments(*source).filter(f"event_time < '{cutoff}'")
            ),
            purchase_features.geo_block(
                load(*source, "geo_events").filter(f"event_time < '{cutoff}'")
            ),
            purchase_features.build_dialog_block(
                load_valid_dialogs(*source, 768).filter(f"event_time < '{cutoff}'"),
                load_topic_vectors(*source, 768),
            ),
        ]
        return purchase_features.assemble_features(keys, blocks)[0].toArrow()

    assert_same_rows(build_features("2022-07-01"), build_features("2030-01-01"))


def test_tokens_depend_on_event_order_but_not_on_hot_keys(frame, spark):
    def make_events(client: str, cells: list[int]) -> list[tuple]:
        return [
            (client, datetime(2022, 1, 1, 0, n // 2), 1, cell, 1)
            for n, cell in enumerate(cells)
        ]

    schema = "client_id string, event_time timestamp_ntz, geohash_4 bigint, geohash_5 bigint, geohash_6 bigint"
    hot_key_df = frame(
        schema,
        *make_events("settled", [1] * 50 + [2] * 50),
        *make_events("restless", [1, 1, 2, 2] * 25),
    )
    sliced_tokens, unsliced_tokens = (
        rows(
            sequence_encoder.build_monthly_tokens(df, "geo").selectExpr(
                "client_id", "sort_array(tokens)"
            )
        )
        for df in (hot_key_df, spark.createDataFrame(hot_key_df.toArrow(), schema))
    )
    assert sliced_tokens == unsliced_tokens
    assert unsliced_tokens[0][1] != unsliced_tokens[1][1]


@pytest.mark.parametrize("kind", ["trx", "geo"])
def test_training_improves_client_matching_across_quarters_and_encoders(
    spark, data_root, kind
):
    monthly_tokens = materialize(
        sequence_encoder.build_monthly_tokens(
            load(spark, data_root / "sf0.01", f"{kind}_events"), kind
        )
    )
    trained_encoders = materialize(
        sequence_encoder.train_encoders(monthly_tokens, 256, seed=1).filter(
            f"emb_kind = '{kind}'"
        )
    )

    def embed(encoders, first_month: str, report_date: date):
        quarter_tokens = monthly_tokens.filter(
            f"month BETWEEN {month_number(first_month)} AND {month_number(report_date) - 1}"
        )
        requests = quarter_tokens.selectExpr(
            "client_id", f"DATE '{report_date}' AS report_next_end"
        ).distinct()
        return dict(
            rows(
                sequence_encoder.encode_requests(quarter_tokens, requests, encoders),
                "client_id",
                "emb_trx",
            )
        )

    def compute_top1_accuracy(encoders) -> float:
        q3_vectors = embed(encoders, "2022-07", date(2022, 10, 31))
        q4_vectors = embed(encoders, "2022-10", date(2023, 1, 31))
        clients = sorted(q3_vectors.keys() & q4_vectors.keys())
        similarity = (
            np.array([q3_vectors[client] for client in clients])
            @ np.array([q4_vectors[client] for client in clients]).T
        )
        return np.mean(similarity.argmax(axis=1) == np.arange(len(clients)))

    threshold = max(compute_top1_accuracy(trained_encoders.filter("pairs = 0")), 0.7)
    assert compute_top1_accuracy(trained_encoders) > threshold
    assert (
        compute_top1_accuracy(
            trained_encoders.filter(f"first_report <= {month_number('2022-07')}")
        )
        > threshold
    )
