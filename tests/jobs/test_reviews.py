"""Test feature screening, drift, reconciliation and file overlap against pandas and small hand-computed examples."""

import math
from datetime import date

import numpy as np
import pytest
from monthwise.operators import screening
from monthwise.plans import audits
from monthwise.sources.readers import Inputs
from tests.awkward_tables import write_table
from tests.support import rows

MAY = date(2022, 5, 31)
JUNE = date(2022, 6, 30)
JULY = date(2022, 7, 31)


def test_rejects_duplicate_feature_across_blocks(frame):
    block_df = frame("client_id string, report_next_end date, x int")
    with pytest.raises(ValueError, match="more than one block"):
        screening.single_feature_auc(block_df, [block_df, block_df])


def test_client_overlap_by_file_and_directory(spark, tmp_path):
    clients_by_file = {
        "train/a 1": "xxy",
        "train/b": "yz",
        "train/empty": "",
        "test/a": "w",
    }
    for name, clients in clients_by_file.items():
        write_table(tmp_path / f"{name}.parquet", "scoring_clients", list(zip(clients)))
    inputs = Inputs(
        "unused", {"geo_events": [str(tmp_path / "train"), str(tmp_path / "test")]}
    )
    overlap_df = audits.file_client_overlap(spark, inputs, sources=["geo"]).where(
        "left_part = 'train/a 1.parquet'"
    )
    assert rows(overlap_df.drop("source", "left_part")) == [
        ("test/a.parquet", 2, 1, 0),
        ("train/a 1.parquet", 2, 2, 2),
        ("train/b.parquet", 2, 2, 1),
    ]
    assert rows(
        audits.file_client_overlap(spark, inputs, sources=["geo"], depth=1)
    ) == [
        ("geo", "test", "test", 1, 1, 1),
        ("geo", "test", "train", 1, 3, 0),
        ("geo", "train", "test", 3, 1, 0),
        ("geo", "train", "train", 3, 3, 3),
    ]
