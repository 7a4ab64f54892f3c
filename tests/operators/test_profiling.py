"""Tests for frequent-value sketches, overlap estimates and source coverage."""

from math import nan

import numpy as np
import pytest

from monthwise.operators import coverage, sketches
from tests.support import get_single_row, rows


def test_frequent_values_fall_back_to_exact_counts_for_uniform_group(spark):
    df = spark.range(6000).selectExpr(
        "id % 2 AS g", "if(id % 4 = 0, id % 8, id) AS value"
    )
    top_values = sketches.estimate_frequent_values(df, ["g"], "value", 2, tracked=50)
    assert rows(top_values, "g", "value", "total") == [
        (0, 0, 3000),
        (0, 4, 3000),
        (1, 1, 3000),
        (1, 3, 3000),
    ]


def test_overlap_estimates_for_large_sets_are_within_tolerance(spark):
    sources = {"a": spark.range(200_000), "b": spark.range(150_000, 400_000)}
    row = get_single_row(
        sketches.estimate_overlaps(
            {name: ids.toDF("client_id") for name, ids in sources.items()}
        )
    )
    assert [row["left_size"], row["right_size"], row["either"]] == pytest.approx(
        [200_000, 250_000, 400_000], rel=0.02
    )
    assert row["shared"] == pytest.approx(50_000, abs=8000)


def test_client_coverage_across_sources(frame):
    geo = frame("client_id string", ("a",), ("b",), ("b",))
    labels = frame("client_id string, y int", ("b", 0), ("c", 1))
    register = coverage.client_register({"geo": geo, "labels": labels}, ["y"])
    assert rows(coverage.find_missing_clients(register, ["geo", "labels"])) == [
        ("geo", "c"),
        ("labels", "a"),
    ]
    assert ("geo", "labels", 2, 2, 1) in rows(
        coverage.overlap_matrix(register, ["geo", "labels"])
    )
    cohorts = coverage.coverage_by_label(
        register, {"all": [], "not_geo": ["geo"]}, ["y"], due="labels"
    )
    assert rows(cohorts) == [("all", "y", 3, 1, 2, 2), ("not_geo", "y", 1, 1, 0, 1)]
