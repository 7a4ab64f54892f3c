"""Tests for source mixing: targets, exact budgets, and output documents."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from monthwise.llm.mixing import (
    Mixture,
    round_robin_weights,
    fixed_weights,
    with_prefix_sum,
)
from tests.llm.prose import generate_text
from tests.support import collect_stage_metrics, get_physical_plan, rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(frame):
    counts = {"big": 170, "mid": 25, "tiny": 5}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return frame(
        DOCS_SCHEMA,
        *((n, generate_text(n, 8 + n % 5), source) for n, source in enumerate(sources)),
    )


def sum_taken_by_source(plan):
    return rows(plan.groupBy("source", "target").agg(F.sum("taken")))


def assert_documents_match_plan(mixture):
    word_counts = Counter()
    for row in mixture.documents().collect():
        word_counts[row["source"], row["doc_id"]] += len(row["text"].encode().split())
    planned_counts = (
        mixture.plan().groupBy("source", "doc_id").agg(F.sum("taken")).collect()
    )
    assert word_counts == {
        (source, doc_id): taken for source, doc_id, taken in planned_counts if taken
    }


def test_prefix_sum_accumulates_across_range_partitions_and_duplicate_rows(frame):
    values = sorted([(n % 17, n % 17 + 1) for n in range(150)] + [(5, 6)] * 200)
    result = with_prefix_sum(
        frame("place int, amount int", *reversed(values)), ["place"], "amount"
    )
    prefix_sums = accumulate((amount for _, amount in values), initial=0)
    assert rows(result) == [
        (*value, prefix_sum) for value, prefix_sum in zip(values, prefix_sums)
    ]


def test_redistributes_budget_from_exhausted_sources(docs, either_join):
    mixture = Mixture(docs, fixed_weights({"big": 1, "mid": 1, "tiny": 1}))
    assert sum_taken_by_source(mixture.plan()) == [
        ("big", 1100.0, 1100),
        ("mid", 750.0, 750),
        ("tiny", 150.0, 150),
    ]
    assert_documents_match_plan(mixture)


def test_takes_full_epochs_first_and_truncates_at_most_one_document_per_source(docs):
    mixture = Mixture(docs, fixed_weights({"big": 2, "mid": 1}), share=0.9015)
    assert {
        source: taken for source, _, taken in sum_taken_by_source(mixture.plan())
    } == {"big": 1202, "mid": 601, "tiny": 0}
    assert (
        mixture.plan()
        .filter("source = 'mid' AND taken NOT BETWEEN 2 * size AND 3 * size")
        .count()
        == 0
    )
    mixed_rows = mixture.documents().collect()
    assert len({(row["doc_id"], row["epoch"]) for row in mixed_rows}) == len(mixed_rows)
    truncated_rows = [row for row in mixed_rows if row["truncated"]]
    assert truncated_rows and len({row["source"] for row in truncated_rows}) == len(
        truncated_rows
    )
    assert all(
        generate_text(row["doc_id"], 12).startswith(row["text"] + " ")
        for row in truncated_rows
    )
    assert_documents_match_plan(mixture)


def test_avoids_shuffling_text_and_fetches_boundary_documents_by_id(
    spark, docs, tmp_path
):
    docs.write.parquet(str(tmp_path / "docs"))
    mixed_df = Mixture(
        spark.read.parquet(str(tmp_path / "docs")), fixed_weights({"big": 1}), share=0.5
    ).documents()
    assert "EqualTo(doc_id" in get_physical_plan(mixed_df)
    assert (
        sum(
            stage.rows_shuffled
            for stage in collect_stage_metrics(spark, mixed_df.collect)
        )
        <= 3
    )


def test_mixing_stops_when_all_sources_are_exhausted(docs):
    plan = Mixture(docs, fixed_weights({"mid": 1, "tiny": 9}), max_epochs=2).plan()
    assert sum_taken_by_source(plan) == [
        ("big", 0.0, 0),
        ("mid", 500.0, 500),
        ("tiny", 100.0, 100),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    weighting = fixed_weights({"big": 1})
    plan = rows(Mixture(docs, weighting, share=0.4).plan())
    assert rows(Mixture(docs.repartition(5), weighting, share=0.4).plan()) == plan
    assert rows(Mixture(docs, weighting, share=0.4, seed=1).plan()) != plan


def test_round_robin_weights_use_code_point_order_with_nulls_last(frame):
    sources = frame("source string", *zip(["a", None, "Z", "é", "", "😀", "～"]))
    weights = {"": 1, "Z": 2, "a": 3, "é": 1, "～": 2, "😀": 3, None: 1}
    assert dict(rows(round_robin_weights((1, 2, 3))(sources))) == weights


def test_edge_case_rows(frame):
    edge_cases = [
        (1, None, "blank"),
        (2, " \n", "blank"),
        (3, "", "same"),
        (4, " " + generate_text(4, 20_000), None),
    ]
    edge_cases += [(None, "one\xa0word two\tthree", "same")] * 100
    schema = f"{DOCS_SCHEMA}, size int, epoch string, row int, `a.b` int"
    mixture = Mixture(
        frame(schema, *((*row, 1, "x", 2, 3) for row in edge_cases)),
        round_robin_weights((1, 2, 3)),
        share=0.05,
    )
    assert sum_taken_by_source(mixture.plan()) == [
        (None, 609.0, 609),
        ("blank", 0.0, 0),
        ("same", 406.0, 406),
    ]
    assert mixture.documents().columns == [
        "doc_id",
        "text",
        "source",
        "size",
        "row",
        "a.b",
        "epoch",
        "truncated",
    ]
    assert_documents_match_plan(mixture)


def test_empty_input(frame):
    mixture = Mixture(frame(DOCS_SCHEMA), round_robin_weights((1, 2, 3)))
    assert (mixture.plan().count(), mixture.documents().count()) == (0, 0)
