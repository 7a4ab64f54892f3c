"""Test jobs with non-default years and embedding dimensions, and with single-class labels."""

from datetime import date, datetime

import pytest

from monthwise.months import Months
from monthwise.plans import geo, modelling
from tests.awkward_tables import write_table
from tests.support import rows

MARCH_2032 = Months("2032-03", "2032-03")


@pytest.fixture
def given(tmp_path):
    """Return a function that writes the named input tables and returns their directory."""

    def write_inputs(**tables):
        for table_name, records in tables.items():
            write_table(tmp_path / f"{table_name}.parquet", table_name, records)
        return tmp_path

    return write_inputs


def test_cell_stats_respect_first_month_and_month_count(spark, given):
    input_dir = given(
        geo_events=[("a", datetime(2032, month, 5), 7) for month in (1, 2, 3, 4)],
        train_targets=[],
    )
    stats_df = geo.geo_cell_month_stats(
        spark, input_dir, first_month="2032-03", month_count=2
    )
    assert rows(stats_df, "report_end") == [(date(2032, 2, 29),), (date(2032, 3, 31),)]


def test_classifier_returns_null_scores_without_positive_labels(spark, given):
    input_dir = given(
        seq_embeddings=[("a", "2032-03-31", "trx", [1, 2])],
        train_targets=[("a", "2032-03-31", 0, 0, 0, 0)],
        holdout_keys=[],
    )
    assert rows(
        modelling.embedding_purchase_classifier(spark, input_dir, dim=2),
        "in_training",
        "score",
    ) == [(True, None)]
