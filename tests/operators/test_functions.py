"""Tests for month ranges and for date, numeric and vector column expressions."""

from datetime import date, datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from monthwise.functions import dates, matrices, numeric, vectors
from monthwise.months import Months, month_name, month_number


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column expression on the given rows, preserving their order."""
    return lambda column, schema, *rows: [
        row[0] for row in frame(schema, *rows).select(column).collect()
    ]


@given(st.dates(date(1000, 1, 1)))
def test_month_numbers_round_trip(day):
    assert month_name(month_number(day)) == f"{day:%Y-%m}"


def test_month_ranges():
    assert Months.counted("2022-11", 3) == Months.parse("2022-11..2023-01")
    assert str(Months.parse("2022-11..")) == "2022-11.."
    with pytest.raises(ValueError, match="after the last"):
        Months("2022-02", "2022-01")
    with pytest.raises(ValueError, match="both"):
        Months("2022-02").require_closed()


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    texts = [
        "2024-02-29",
        "2022-02-29",
        "2022-2-28",
        "2022-02-28 ",
        "2022-02-28\n",
        "2022",
        "NaT",
        "",
        None,
    ]
    assert (
        evaluate(dates.parse_date("t"), "t string", *zip(texts))
        == [date(2024, 2, 29)] + [None] * 8
    )


@pytest.mark.parametrize(("snap", "day"), [(True, 31), (False, 30)])
def test_shift_months_from_end_of_short_month(evaluate, snap, day):
    assert evaluate(
        dates.shift_months("d", 1, snap), "d date", (date(2022, 11, 30),)
    ) == [date(2022, 12, day)]


@pytest.mark.parametrize(
    ("snap", "expected"),
    [(True, [date(2022, 3, 31), date(2022, 2, 28)]), (False, [date(2022, 3, 28)] * 2)],
)
def test_event_report_month(evaluate, snap, expected):
    times = [datetime(2022, 2, 10), datetime(2022, 1, 31, 23, 59, 59), None]
    assert evaluate(
        dates.event_report_month("t", snap), "t timestamp_ntz", *zip(times)
    ) == [*expected, None]


def test_seconds_between_ignores_dst_transitions(evaluate):
    interval = datetime(2022, 3, 13), datetime(2022, 3, 14, 0, 0, 0, 250)
    assert evaluate(
        dates.seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", interval
    ) == [86_400.00025]


def test_safe_ratio_returns_default_when_undefined(evaluate):
    cases = (0, 0), (1, 0), (None, 1), (1, 4)
    assert evaluate(numeric.safe_ratio("a", "b"), "a int, b int", *cases) == [
        0,
        0,
        0,
        0.25,
    ]
    assert evaluate(
        numeric.safe_ratio("a", "b", 1.0, None), "a int, b int", (1, -1), (1, 0)
    ) == [None, 1]


def test_row_statistics_skip_nulls(frame):
    df = frame("a double, b double, c double", (1, None, 4), (None, None, None))
    stats = df.select(*numeric.row_stats(["a", "b", "c"]).values()).collect()
    assert stats == [(2.5, 4, 1, 5), (None,) * 4]


def test_vector_validation_errors(evaluate):
    cases = [
        None,
        [],
        [1],
        [1, 2, nan],
        [1, None],
        [nan, 1],
        [inf, 1],
        [1, -inf],
        [0, 0],
    ]
    expected = ["no_vector"] * 2 + ["wrong_length"] * 2 + ["bad_element"] * 4 + [None]
    assert (
        evaluate(vectors.vector_validation_error("v", 2), "v array<float>", *zip(cases))
        == expected
    )


def test_split_vector_allows_shorter_last_chunk(frame):
    assert frame("v array<float>", ([1, 2, 3, 4, 5],)).select(
        vectors.split_vector("v", 5, 2)
    ).first() == (
        [1, 2],
        [3, 4],
        [5],
    )


def test_cosine_similarity_and_euclidean_distance(evaluate):
    schema = "a array<float>, b array<float>"
    pairs = [([0, 0], [3, 4]), ([3, 0], [3, 4]), ([1], [1, 1])]
    assert evaluate(vectors.cosine_similarity("a", "b"), schema, *pairs) == [
        0,
        0.6,
        None,
    ]
    assert evaluate(vectors.euclidean_distance("a", "b"), schema, *pairs) == [
        5,
        4,
        None,
    ]


@settings(deadline=None)
@given(
    arrays(
        st.sampled_from(["f4", "f8"]),
        array_shapes(min_dims=2, max_dims=2),
        elements=st.floats(-9, 9, width=32),
    )
)
def test_matrices_round_trip_through_both_arrow_encodings(matrix):
    for column in (matrices.pack_vectors(matrix), matrices.to_arrow_array(matrix)):
        np.testing.assert_array_equal(
            matrices.to_matrix(column[1:], matrix.shape[1]), matrix[1:]
        )


def test_to_matrix_rejects_wrong_vector_length():
    with pytest.raises(ValueError, match="2 elements"):
        matrices.to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]), 2)
