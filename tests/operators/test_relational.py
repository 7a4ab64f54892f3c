"""Tests for projections, filters, unions and joins."""

from datetime import date, datetime
from math import nan

import pytest

from monthwise.operators import relational
from tests.support import get_single_row, rows

CLIENT_MONTH_SCHEMA = "client_id string, report_next_end date"
MAY, JUNE = date(2022, 5, 31), date(2022, 6, 30)


def test_project_columns_ignores_missing_drop_columns(frame):
    df = frame("a int, b int, `c d` int", (1, 2, 3))
    assert get_single_row(
        relational.project_columns(df, rename={"c d": "c"}, drop=["b", "absent"])
    ) == {"a": 1, "c": 3}
    assert relational.project_columns(df, keep=["b"]).columns == ["b"]


def test_add_feature_affixes_skips_key_columns(frame):
    assert relational.add_feature_affixes(
        frame("k int, a int"), ["k"], "geo_", "_ftime"
    ).columns == ["k", "geo_a_ftime"]


def test_packed_array_takes_position_of_first_source_column(frame):
    df = relational.pack_columns_into_arrays(
        frame("a int, b int, c int", (1, 2, 3)), {"ends": ["a", "c"]}
    )
    assert list(get_single_row(df).items()) == [("ends", [1, 3]), ("b", 2)]


def test_time_range_bounds_are_inclusive(frame):
    times = [
        None,
        datetime(2022, 5, 30, 23),
        datetime(2022, 5, 31),
        datetime(2022, 6, 30),
        datetime(2022, 6, 30, 1),
    ]
    df = frame("t timestamp_ntz", *zip(times))
    assert rows(relational.filter_time_range(df, "t", MAY, JUNE)) == [*zip(times[2:4])]


def test_filter_rows_applies_all_predicates(frame):
    df = frame("a int, b string", (1, "x"), (2, "x"), (2, "y"), (3, "x"), (None, "x"))
    assert rows(relational.filter_rows(df, "a > 1", a=[1, 2], b="x")) == [(2, "x")]


def test_null_and_nan_are_treated_as_missing(frame):
    df = frame("a double, b int", (nan, None), (None, 1))
    assert rows(relational.fill_missing(df)) == [(0, 0), (0, 1)]
    assert rows(relational.fill_missing(df, 7, ["a"])) == [(7, None), (7, 1)]
    assert rows(relational.nan_to_null(df)) == [(None, None), (None, 1)]


def test_distinct_keys_and_deduplicate_by_key(frame):
    df = frame("k string, n int", ("a", 2), ("a", 1), ("a", 1), ("b", 5), (None, 0))
    assert rows(relational.distinct_keys(df, ["k"])) == [("a",), ("b",)]
    assert rows(relational.deduplicate_by_key(df, ["k"], ["n"])) == [
        (None, 0),
        ("a", 1),
        ("b", 5),
    ]


def test_sort_and_limit_returns_head_or_tail_in_order(frame):
    df = frame("n int", (3,), (1,), (4,), (2,))
    assert relational.sort_and_limit(df, ["n"], 2).collect() == [(1,), (2,)]
    assert relational.sort_and_limit(df, ["n"], 2, from_end=True).collect() == [
        (3,),
        (4,),
    ]


def test_union_tagged_keeps_duplicates_and_null_fills_missing_columns(frame):
    sources = {"x": frame("a int", (1,), (1,)), "y": frame("b int, a int", (2, 3))}
    assert rows(relational.union_tagged(sources)) == [
        ("x", 1, None),
        ("x", 1, None),
        ("y", 3, 2),
    ]


def test_sample_selects_client_months_and_holdout_excludes_clients(frame):
    df = frame(CLIENT_MONTH_SCHEMA, ("a", MAY), ("a", JUNE), ("b", MAY))
    keys_df = frame(CLIENT_MONTH_SCHEMA, ("a", MAY), ("a", MAY), ("c", None))
    assert rows(relational.restrict_to_sample(df, keys_df)) == [("a", MAY)]
    assert rows(relational.exclude_holdout(df, keys_df)) == [("b", MAY)]


def test_merge_feature_blocks_left_joins_and_rejects_duplicate_columns(frame):
    base_df = frame(CLIENT_MONTH_SCHEMA, ("a", MAY), ("b", MAY))
    block_df = frame(f"{CLIENT_MONTH_SCHEMA}, n int", ("a", MAY, 1), ("c", MAY, 2))
    assert rows(relational.merge_feature_blocks(base_df, block_df)) == [
        ("a", MAY, 1),
        ("b", MAY, None),
    ]
    with pytest.raises(ValueError, match="share the names"):
        relational.merge_feature_blocks(base_df, block_df, block_df)
