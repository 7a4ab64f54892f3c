"""Test that models score the expected rows, exclude holdout clients from training and rank buyers above non-buyers."""

import numpy as np
import pytest

from monthwise.plans import modelling
from monthwise.plans.audits_sql import SCORING_SNAPSHOT
from monthwise.plans.common_sql import MERGED_LABELS, TARGETS, merged
from tests.support import assert_same_rows, auc, only_on, parametrize_jobs


def assert_probabilities(scores):
    assert all(0 <= score <= 1 for score in scores.to_pylist())


@parametrize_jobs(modelling.train_purchase_models)
def test_scores_every_holdout_month_for_every_product(dataset, result, published):
    expected_sql = " UNION ALL ".join(
        f"""SELECT client_id, mon AS report_next_end, {product} AS product, target_{product} AS bought
        FROM {merged("train_targets")} SEMI JOIN holdout_keys USING (client_id)"""
        for product in range(1, 5)
    )
    assert_same_rows(result.drop_columns("score"), dataset.sql(expected_sql))
    assert_probabilities(result["score"])
    assert (
        published("purchase_models/models")
        .where("size(features) = size(weights)")
        .count()
        == 4
    )


@only_on("large")
@parametrize_jobs(modelling.train_purchase_models)
def test_purchase_models_rank_holdout_buyers_higher(result, published):
    # With fewer than 50 buyers, sampling noise alone shifts the AUC by more than 0.04.
    eligible_groups = [
        group
        for _, group in result.to_pandas().groupby("product")
        if group["bought"].sum() >= 50
    ]
    assert min(auc(group["score"], group["bought"]) for group in eligible_groups) > 0.6
    grouped_scores = (
        published("purchase_models/scores")
        .toArrow()
        .to_pandas()
        .groupby(["product", "holdout"])
    )
    for metrics in published("purchase_models/quality").collect():
        group = grouped_scores.get_group((metrics["product"], metrics["holdout"]))
        assert metrics["auc"] == pytest.approx(auc(group["score"], group["bought"]))


@parametrize_jobs(modelling.score_submission)
def test_every_listed_client_is_scored_once(dataset, result):
    expected_keys = dataset.sql(
        f"SELECT client_id, report_next_end FROM ({SCORING_SNAPSHOT})"
    )
    assert_same_rows(result.drop_columns(TARGETS), expected_keys)
    for target in TARGETS:
        assert_probabilities(result[target])


@only_on("large")
@parametrize_jobs(modelling.score_submission)
def test_previous_buyers_score_higher(dataset, result):
    for target in TARGETS:
        is_buyer = (
            f"client_id IN (SELECT client_id FROM {MERGED_LABELS} WHERE {target} = 1)"
        )
        means = dataset.sql(
            f"SELECT {is_buyer}, avg({target}) AS score FROM got GROUP BY 1 ORDER BY 1",
            got=result,
        )
        non_buyer_mean, buyer_mean = means["score"].to_pylist()
        assert buyer_mean > non_buyer_mean


@only_on("sample")
@parametrize_jobs(modelling.score_submission)
def test_saved_models_reproduce_scores(dataset, job, result):
    outputs = dataset.outputs(job)
    assert_same_rows(
        job(dataset.spark, dataset.folder, outputs.folder, reuse_models=True).toArrow(),
        result,
    )
    assert outputs.table("submission/models").superseded() == []


@only_on("large")
@parametrize_jobs(modelling.compare_samplers)
def test_full_and_random_samplers_exceed_auc_threshold(result, published):
    reported_auc = dict(published("sampler_quality").select("sampler", "auc").collect())
    for sampler, group in result.to_pandas().groupby("sampler"):
        assert reported_auc[sampler] == pytest.approx(
            auc(group["score"], group["is_target"])
        )
    assert min(reported_auc["full"], reported_auc["random"]) > 0.6
