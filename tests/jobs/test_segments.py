"""Test that clustering converges, PCA matches NumPy and learned embeddings distinguish clients."""

import numpy as np
import pyarrow as pa

from monthwise.plans import segments
from monthwise.plans.common import load_requested_keys
from monthwise.plans.common_sql import (
    REQUESTS,
    VALID_DIALOGS,
    age,
    mean_vectors,
    next_month_end,
    parse_date,
    usable,
)
from monthwise.sources.readers import Inputs, load
from tests.support import assert_same_rows, auc, only_on, parametrize_jobs

SEQUENCES = f"""(
    SELECT client_id, {parse_date("report_next_end")} AS report_next_end, emb_kind, emb_trx::DOUBLE[] AS v
    FROM seq_embeddings WHERE {usable("emb_trx", 256)}
)"""
SEQUENCE_POINTS = mean_vectors(
    f"{SEQUENCES} WHERE report_next_end = last_day(report_next_end)",
    "emb_kind, client_id, report_next_end",
)


def assert_converged(clustered_pdf, k):
    points = np.stack(clustered_pdf["mean"])
    labels = clustered_pdf["cluster_id"].to_numpy()
    k = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(k))
    sq_distances = np.column_stack(
        [
            np.square(points - points[labels == n].mean(axis=0)).sum(axis=1)
            for n in range(k)
        ]
    )
    assigned_sq_distances = sq_distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(
        clustered_pdf["centre_distance"], np.sqrt(assigned_sq_distances), atol=1e-9
    )
    assert (
        assigned_sq_distances.sum() - sq_distances.min(axis=1).sum()
        <= 0.001 * assigned_sq_distances.sum()
    )


@parametrize_jobs(segments.cluster_sequence_embeddings)
def test_sequence_clusters_converge(dataset, result):
    points = dataset.sql(f"FROM {SEQUENCE_POINTS}")
    assert_same_rows(result.select([0, 1, 2]), points.select([0, 1, 2]))
    for _, group in result.to_pandas().merge(points.to_pandas()).groupby("emb_kind"):
        assert_converged(group, 8)


@only_on("sample")
@parametrize_jobs(segments.cluster_sequence_embeddings, segments.cluster_dialog_months)
def test_saved_centroids_reproduce_cluster_assignments(dataset, job, result):
    rerun_df = job(
        dataset.spark,
        dataset.folder,
        dataset.outputs(job).folder,
        clusters=2,
        reuse_centres=True,
    )
    assert_same_rows(rerun_df.toArrow(), result)


@parametrize_jobs(segments.cluster_dialog_months)
def test_dialog_clusters_converge(dataset, result):
    dialogs_sql = f"(SELECT *, {next_month_end('event_time')} AS report_next_end FROM usable WHERE event_time IS NOT NULL)"
    means_sql = mean_vectors(dialogs_sql, "client_id, report_next_end")
    points = dataset.sql(
        f"WITH {VALID_DIALOGS} SELECT * RENAME (members AS dialog_count) FROM {means_sql}"
    )
    assert_same_rows(result.select([0, 1, 2]), points.select([0, 1, 2]))
    if points.num_rows:
        assert_converged(result.to_pandas().merge(points.to_pandas()), 13)


@parametrize_jobs(segments.embedding_principal_components)
def test_principal_components_match_numpy(dataset, result, published):
    coordinates = published("principal_components/coordinates").toArrow().to_pandas()
    expected = []
    for kind, group in dataset.sql(f"FROM {SEQUENCES}").to_pandas().groupby("emb_kind"):
        variances = np.linalg.eigvalsh(np.cov(np.stack(group["v"]).T))[::-1]
        variance_ratios = variances / variances.sum()
        for i in range(16):
            values = [
                kind,
                i + 1,
                len(group),
                variances[i],
                variance_ratios[i],
                variance_ratios[: i + 1].sum(),
            ]
            expected.append(dict(zip(result.column_names, values)))
        projected = np.stack(
            coordinates["coordinates"][coordinates["emb_kind"] == kind]
        )
        np.testing.assert_allclose(
            projected.T @ projected / (len(group) - 1),
            np.diag(variances[:16]),
            atol=1e-8,
        )
    assert_same_rows(result, pa.Table.from_pylist(expected, result.schema))


@parametrize_jobs(segments.learn_sequence_embeddings)
def test_embeds_prior_events_for_every_request(dataset, result):
    expected_sql = " UNION ALL ".join(
        f"""SELECT asked.*, '{kind}' AS emb_kind, count(event_time) AS event_count
        FROM {REQUESTS} asked LEFT JOIN {kind}_events e ON e.client_id = asked.client_id AND {age("event_time")} >= 1
        GROUP BY ALL""" for kind in ("trx", "geo")
    )
    assert_same_rows(
        result.drop_columns(["encoder_pairs", "emb_trx"]), dataset.sql(expected_sql)
    )
    vectors = np.reshape(result["emb_trx"].to_pylist(), (result.num_rows, 256))
    np.testing.assert_allclose(
        np.linalg.norm(vectors, axis=1), np.sign(result["event_count"]), atol=1e-5
    )


@only_on("sample")
@parametrize_jobs(segments.learn_sequence_embeddings)
def test_embedding_similarity_is_higher_within_than_between_clients(result):
    for _, group in result.to_pandas().query("event_count > 0").groupby("emb_kind"):
        by_client = group.sort_values("report_next_end").groupby("client_id")
        earliest = by_client.first()
        latest = by_client.last()
        has_long_gap = (latest["report_next_end"] - earliest["report_next_end"]).map(
            lambda gap: gap.days > 200
        )
        similarity = (
            np.stack(earliest["emb_trx"][has_long_gap])
            @ np.stack(latest["emb_trx"][has_long_gap]).T
        )
        assert auc(similarity.ravel(), np.eye(len(similarity)).ravel()) > 0.65


@only_on("sample")
@parametrize_jobs(segments.learn_sequence_embeddings)
def test_embeddings_are_unaffected_by_early_requests_and_future_events(
    dataset, job, result, tmp_path
):
    spark, paths = dataset.spark, {}
    for table in ("trx_events", "geo_events"):
        paths[table] = [str(tmp_path / table)]
        load(spark, dataset.folder, table).where(
            "event_time < '2022-08-01'"
        ).write.parquet(*paths[table])
    requests_df = load_requested_keys(spark, dataset.folder).where(
        "report_next_end <= '2022-08-31'"
    )
    early_request_df = spark.sql(
        "SELECT 'early' AS client_id, DATE '2020-12-31' AS report_next_end"
    )
    rerun_df = job(
        spark,
        Inputs(dataset.folder, paths),
        key_list=requests_df.union(early_request_df),
    )
    assert rerun_df.where("client_id = 'early' AND encoder_pairs = 0").count() == 2
    expected = dataset.sql(
        "FROM result WHERE report_next_end <= '2022-08-31'", result=result
    )
    assert_same_rows(rerun_df.where("client_id != 'early'").toArrow(), expected)
    dataset.assert_none(
        "SELECT 1 FROM result GROUP BY emb_kind HAVING max(encoder_pairs) < 5 * min(encoder_pairs)"
    )
