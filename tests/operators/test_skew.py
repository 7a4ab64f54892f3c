"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from monthwise.operators import ordering, skew
from monthwise.operators.skew import NO_HOT_KEYS, HotKeys
from tests.support import get_physical_plan, rows

NUM_ROWS = 1800


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame where a third of the rows share one key, a sixth have a null key, and many are duplicates."""
    session = strained.newSession()
    for conf_key in (skew.HOT_KEY_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(conf_key, strained.conf.get(conf_key))
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 101) END AS client_id"
    return session.range(0, NUM_ROWS, numPartitions=12).selectExpr(
        key_expr, "greatest(id % 7, 5) AS n"
    )


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_hot_keys_and_salt_bucket_counts(skewed):
    assert HotKeys.find(skewed).ways == {"hot": 16, None: 8}


def test_salt_bucket_counts_are_estimated_for_large_tables(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS cell")
    assert HotKeys.find(df, "cell").ways == {-1: 8}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.sparkSession.range(50).selectExpr(
        "if(id = 0, 'hot', string(id)) AS client_id", "id"
    )
    assert rows(skew.salted_join(skewed, lookup_df, ["client_id"], how)) == rows(
        skewed.join(lookup_df, "client_id", how)
    )


def test_salting_reduces_max_partition_size(skewed):
    lookup_df = skewed.select("client_id").distinct().withColumn("known", lit(True))
    salted_df, unsalted_df = (
        skew.salted_join(skewed, lookup_df, ["client_id"], hot=hot_keys).filter(
            "known OR n > 0"
        )
        for hot_keys in (None, NO_HOT_KEYS)
    )
    assert (
        max_partition_rows(salted_df)
        < NUM_ROWS / 4
        < NUM_ROWS / 3
        <= max_partition_rows(unsalted_df)
    )


def test_apply_per_client_processes_each_row_once(skewed):
    def add_totals(df, hot_keys):
        return skew.with_group_totals(
            df, ["client_id"], {"total": F.sum("n")}, hot_keys
        )

    non_null_df = skewed.dropna()
    assert rows(skew.apply_per_client(non_null_df, add_totals)) == rows(
        add_totals(non_null_df, NO_HOT_KEYS)
    )
    assert (
        max_partition_rows(
            skew.apply_per_client(non_null_df, add_totals).filter("total > 0")
        )
        < NUM_ROWS / 4
    )


def test_add_row_number_splits_duplicate_rows_across_partitions(skewed):
    non_null_df = skewed.dropna()
    window = "OVER (PARTITION BY client_id ORDER BY n)"
    expected_df = non_null_df.selectExpr(
        "*", f"row_number() {window}", "count(*) OVER (PARTITION BY client_id)"
    )
    numbered_df = ordering.add_row_number(non_null_df, ["client_id"], ["n"])
    assert rows(numbered_df) == rows(expected_df)
    assert max_partition_rows(numbered_df.filter("client_id = 'hot'")) < NUM_ROWS / 12


def test_running_totals_continue_across_slices(skewed):
    non_null_df = skewed.dropna()
    window = "OVER (PARTITION BY client_id ORDER BY n ROWS UNBOUNDED PRECEDING)"
    expected_df = non_null_df.selectExpr(
        "*", f"sum(n) {window}", "sum(n) OVER (PARTITION BY client_id)"
    )
    assert rows(
        ordering.add_running_total(non_null_df, ["client_id"], ["n"], "n")
    ) == rows(expected_df)


def test_task_retries_do_not_change_results(skewed):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 5 == 0
        ):
            raise OSError("made-up loss of an executor")

    def add_totals_and_row_numbers(df):
        totals_df = skew.with_group_totals(
            df, ["client_id"], {"total": F.sum("n")}, HotKeys.find(df)
        )
        return ordering.add_row_number(totals_df, ["client_id"], ["n"])

    non_null_df = skewed.dropna()
    assert rows(
        add_totals_and_row_numbers(
            non_null_df.mapInArrow(fail_first_attempt, non_null_df.schema)
        )
    ) == rows(add_totals_and_row_numbers(non_null_df))


@pytest.mark.parametrize(("limit", "broadcast"), [(7, True), (6, False)])
def test_broadcasts_only_within_row_limit(skewed, monkeypatch, limit, broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    joined_df = skewed.join(
        skew.broadcast_if_small(skewed.sparkSession.range(7).toDF("n")), "n"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == NUM_ROWS


@pytest.mark.parametrize(
    ("limit", "only_if_cheap", "kept"),
    [(1, True, NUM_ROWS / 3), (0, True, NUM_ROWS), (0, False, NUM_ROWS / 3)],
)
def test_filter_by_keys_joins_or_skips_filter_above_broadcast_limit(
    skewed, monkeypatch, limit, only_if_cheap, kept
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    keys_df = skewed.sparkSession.sql("SELECT 'hot' AS client_id")
    assert (
        skew.filter_by_keys(skewed, keys_df, ["client_id"], only_if_cheap).count()
        == kept
    )


@pytest.mark.parametrize(
    ("limit", "strays"),
    [(1_000, 0.02), (30, 0.25), (20, 1)],
    ids=["roomy", "full", "too small"],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, limit, strays
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(20_000)
    candidate_df, unmatched_df = skew.split_by_bloom_filter(
        df, df.filter("id % 10 = 0"), ["id"]
    )
    assert rows(candidate_df.union(unmatched_df)) == rows(df)
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidate_df.count() <= 2_000 + strays * 18_000
    assert "hashpartitioning" not in get_physical_plan(candidate_df.union(unmatched_df))


def test_bloom_filter_is_skipped_for_mismatched_key_types(spark):
    candidate_df, unmatched_df = skew.split_by_bloom_filter(
        spark.range(100), spark.range(50).selectExpr("int(id) AS id"), ["id"]
    )
    assert (candidate_df.count(), unmatched_df.count()) == (100, 0)


def test_filter_by_keys_with_bloom_filter_matches_semi_join(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    keys_df = skewed.sparkSession.range(60).selectExpr(
        "if(id = 0, 'hot', string(nullif(id, 1))) AS client_id"
    )
    assert rows(skew.filter_by_keys(skewed, keys_df, ["client_id"])) == rows(
        skewed.join(keys_df, "client_id", "left_semi")
    )
