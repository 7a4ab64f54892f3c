"""Tests that operators limit the number of records and bytes they shuffle."""

import math
from datetime import date

from monthwise.models import sequence_encoder
from monthwise.operators import screening
from monthwise.session import materialize
from monthwise.sources.schemas import TARGETS
from tests.support import collect_stage_metrics, rows

MAY_CLIENT_KEY_EXPRS = "string(id) AS client_id", "DATE '2022-05-31' AS report_next_end"


def test_screening_shuffles_each_value_once(spark):
    df = spark.range(20_000).selectExpr(
        *MAY_CLIENT_KEY_EXPRS,
        *(f"id % 2 AS {target}" for target in TARGETS),
        *(f"id AS x{n}" for n in range(10)),
    )
    results = []
    stages = collect_stage_metrics(
        spark,
        lambda: results.extend(rows(screening.single_feature_auc(df, [df]), "auc")),
    )
    assert results == [(0.50005,)] * 40
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * 10 * 20_000


def test_drift_does_not_replicate_values_to_every_later_month(spark):
    df = spark.range(12_000).selectExpr(
        "add_months(DATE '2022-01-31', int(id div 1000)) AS report_next_end", "id"
    )
    results = []
    stages = collect_stage_metrics(
        spark, lambda: results.extend(rows(screening.feature_drift(df)))
    )
    assert [row[-1] for row in results] == [None, *[1.0] * 11]
    assert sum(stage.rows_shuffled for stage in stages) < 1.5 * 12_000


def test_encoding_shuffles_under_three_bytes_per_token(spark):
    tokens_expr = "transform(sequence(0, 499), n -> struct(n AS slot, 1L AS early, 1 + id % 2 AS late)) AS tokens"
    monthly_tokens = spark.range(400).selectExpr(
        *MAY_CLIENT_KEY_EXPRS,
        "'geo' AS emb_kind",
        "0 AS month",
        "1L AS events",
        tokens_expr,
    )
    encoders = materialize(
        sequence_encoder.train_encoders(monthly_tokens.limit(0), 4, 0)
    )
    requests = spark.range(400).selectExpr(*MAY_CLIENT_KEY_EXPRS)
    stages = collect_stage_metrics(
        spark,
        sequence_encoder.encode_requests(
            materialize(monthly_tokens), requests, encoders
        ).collect,
    )
    assert sum(stage.bytes_shuffled for stage in stages) < 3 * 400 * 500
