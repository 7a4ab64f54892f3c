"""Skew-aware joins and per-client aggregations for data where one key holds a large share of the rows.

``HotKeys`` lists the few values of a column that have too many rows for one task. It only affects how rows are
partitioned: no row is dropped, and the results are the same whichever keys it lists.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from monthwise.session import materialize, get_shuffle_partitions, small_tasks

# Session config key for the row count above which a key is hot, and its default.
HOT_KEY_SETTING = "spark.monthwise.hotKeyRows"
HOT_KEY_ROWS = 50_000
# Only the most frequent keys are tracked. Any other key has under 1/5,000 of the rows and takes the regular path.
MAX_HOT_KEYS = 5_000
MAX_BROADCAST_ROWS = 500_000
# Target events per task, given that each may be replicated for every level and every month of a half-year.
TASK_ROWS = 200_000
# Session config key for the target rows per shuffle partition. Defaults to TASK_ROWS.
PARTITION_ROWS_SETTING = "spark.monthwise.partitionRows"
# Key counts are estimated from a sample in which a key at the hot threshold appears about this many times.
_SIGHTINGS = 100
# A Bloom filter row is just two numbers, so this many take about as much space as one broadcast table row.
_WORDS_PER_ROW = 4
# Keys per 64-bit Bloom filter word. The false positive rate is under 2% at the minimum and 25% at the maximum.
_FEWEST_PER_WORD, _MOST_PER_WORD = 4, 20


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of one column, each mapped to the number of tasks to split its rows across.

    ``hot_rows`` and ``other_rows`` are estimates. ``alone`` means the input is known to contain only hot keys.
    """

    column: str = "client_id"
    ways: Mapping[Hashable, int] = field(default_factory=dict)
    hot_rows: int = 0
    other_rows: int = 0
    alone: bool = False

    @classmethod
    def find(cls, rows: DataFrame, column: str = "client_id") -> "HotKeys":
        """Detect hot keys by sampling ``column``. This triggers one scan, so ``rows`` should be cheap to read."""
        threshold = int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        sample_threshold = min(threshold, _SIGHTINGS)
        sample_counts = (
            rows.select(col(column).alias("key"))
            .sample(sample_threshold / threshold, seed=0)
            .groupBy("key")
            .count()
        )
        grouped = sample_counts.groupBy(
            expr(f"count > {sample_threshold} AS is_hot"),
            expr(f"if(count > {sample_threshold}, key, NULL) AS key"),
        )
        key_counts = (
            grouped.agg(F.sum("count").alias("count"))
            .orderBy("is_hot", desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        hot_counts = dict(
            [(key, count) for is_hot, key, count in key_counts if is_hot][:MAX_HOT_KEYS]
        )
        max_tasks = 4 * get_shuffle_partitions(rows.sparkSession)
        tasks_per_key = {
            key: min(count / sample_threshold, max_tasks)
            for key, count in hot_counts.items()
        }
        # Round up to powers of two to keep the expression in ``spread`` short, however many keys there are.
        salt_buckets = {
            key: 2 ** math.ceil(math.log2(num_tasks))
            for key, num_tasks in tasks_per_key.items()
        }
        other_count = sum(count for is_hot, _, count in key_counts if not is_hot)
        return cls(
            column,
            salt_buckets,
            sum(hot_counts.values()) * threshold // sample_threshold,
            other_count * threshold // sample_threshold,
        )

    def __bool__(self) -> bool:
        return bool(self.ways)

    @property
    def all_rows(self) -> int:
        """The estimated total row count of the input."""
        return self.hot_rows + self.other_rows

    def spread(self) -> Column:
        """Return the number of salt buckets for each row's key; 1 unless the key is hot."""
        cases = [
            when(
                self._among(
                    key
                    for key, key_buckets in self.ways.items()
                    if key_buckets == num_buckets
                ),
                num_buckets,
            )
            for num_buckets in sorted(set(self.ways.values()), reverse=True)
        ]
        return coalesce(*cases, lit(1))

    def branch(
        self,
        rows: DataFrame,
        regular_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``hot_fn`` to the rows of hot keys and ``regular_fn`` to the rest, and union the results."""
        if not self:
            return regular_fn(rows)
        is_hot = self._among(self.ways)
        return regular_fn(rows.filter(~is_hot)).unionByName(hot_fn(rows.filter(is_hot)))

    def _among(self, keys: Iterable[Hashable]) -> Column:
        keys = list(keys)
        column = col(self.column)
        in_keys = column.isin([key for key in keys if key is not None])
        return (
            column.isNull() | in_keys if None in keys else column.isNotNull() & in_keys
        )


NO_HOT_KEYS = HotKeys()


@dataclass(frozen=True)
class LargeGroups:
    """The rows of groups that exceed a size limit, and the size of the largest group."""

    rows: DataFrame
    largest: int


def repartition_by_keys(
    rows: DataFrame, *keys: str, in_order: bool = False, tasks: float = 0
) -> DataFrame:
    """Hash-partition by ``keys`` ahead of a step that multiplies rows; with ``in_order``, range-partition instead.

    AQE coalesces partitions based on their size *before* that step. An explicit partition count prevents this when
    coalescing could only leave cores idle, or when the step needs more ``tasks`` than there are cores to fit in memory.
    """
    repartition = rows.repartitionByRange if in_order else rows.repartition
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_partitions <= num_cores or tasks > num_cores:
        # With fewer partitions than the session setting, a downstream join would shuffle the rows again.
        return repartition(max(num_partitions, math.ceil(tasks)), *keys)
    return repartition(*keys)


def scaled_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions with ``rows``, however low the session setting is."""
    return small_tasks(
        spark,
        math.ceil(rows / int(spark.conf.get(PARTITION_ROWS_SETTING, str(TASK_ROWS)))),
    )


def apply_per_client(
    events: DataFrame,
    transform: Callable[[DataFrame, HotKeys], DataFrame],
    hot: HotKeys | None = None,
    rows_per_task: int = TASK_ROWS,
) -> DataFrame:
    """Apply ``transform`` separately to regular and hot clients. Its grouping and join keys must include ``client_id``.

    A regular client's few rows are scattered across the input, so partial aggregation gains little. These rows are
    repartitioned by client once, at most about ``rows_per_task`` per task, and need no further shuffle. Hot clients are
    not repartitioned: each aggregation combines map-side before its own shuffle, and ``transform`` receives the hot
    keys so that its joins can keep their rows distributed.
    """
    hot = HotKeys.find(events) if hot is None else hot
    return hot.branch(
        events,
        lambda rows: transform(
            repartition_by_keys(
                rows, "client_id", tasks=hot.other_rows / rows_per_task
            ),
            NO_HOT_KEYS,
        ),
        lambda rows: transform(rows, replace(hot, alone=True)),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``table`` with one row per key (inner, left, semi or anti).

    Only hot keys are salted, and only their ``table`` rows are replicated. If ``hot`` is omitted, hot keys are detected
    on the first join column. If ``hot.alone`` is set and the hot column is the only join key, the few matching
    ``table`` rows are broadcast instead.
    """
    hot = HotKeys.find(rows, on[0]) if hot is None else hot
    if not hot:
        return rows.join(table, list(on), how)
    if hot.alone and list(on) == [hot.column]:
        return rows.join(
            broadcast(table.filter(col(hot.column).isin(list(hot.ways)))), list(on), how
        )
    # Salt by partition ID: unlike a hash, it also splits identical rows, and it is stable across task retries.
    salted_df = rows.withColumn("_salt", spark_partition_id() % hot.spread())
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), hot.spread() - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    table = materialize(table)
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    superset_df: DataFrame | None = None,
) -> tuple[DataFrame, LargeGroups | None]:
    """Split ``rows`` into groups of at most ``limit`` rows and larger groups (``None`` if there are none).

    Unlike ``HotKeys``, this uses exact counts, for operations that hold a whole group in memory. ``rows`` should be
    materialized unless group sizes come from ``superset_df``: any superset of ``rows`` whose keys are cheap to read.
    """
    oversized_keys = (
        (rows if superset_df is None else superset_df)
        .groupBy(*keys)
        .count()
        .filter(col("count") > limit)
    )
    largest_group = oversized_keys.orderBy(desc("count")).first()
    if largest_group is None:
        return rows, None
    oversized_keys = broadcast_if_small(oversized_keys)
    large_groups = LargeGroups(
        rows.join(oversized_keys, list(keys), "left_semi"), largest_group["count"]
    )
    return rows.join(oversized_keys, list(keys), "left_anti"), large_groups


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``table`` and definite non-matches.

    ``table`` should be materialized. Only a size-bounded Bloom filter is broadcast, which supports 80 times as many
    keys as a direct broadcast. Beyond that, or if the key types differ, all rows are returned as possible matches.
    """
    key_hash = xxhash64(*on)
    max_words = _WORDS_PER_ROW * MAX_BROADCAST_ROWS
    num_keys = table.agg(approx_count_distinct(key_hash)).first()[0]
    if (
        num_keys >= _MOST_PER_WORD * max_words
        or rows.select(*on).dtypes != table.select(*on).dtypes
    ):
        return rows, rows.limit(0)
    # The lowest 18 bits of the hash select three bits within a word; the remaining bits select the word.
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    word_idx = shiftrightunsigned(key_hash, 18) % min(
        max_words, num_keys // _FEWEST_PER_WORD + 1
    )
    bloom_df = broadcast(
        materialize(
            table.groupBy(word_idx.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
        )
    )
    might_contain = (word_idx == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], only_if_cheap: bool = False
) -> DataFrame:
    """Keep the rows whose key is in the materialized ``keys_df``, using a broadcast semi join if it is small enough.

    Otherwise rows are prefiltered with ``split_by_bloom_filter`` before the join. ``only_if_cheap`` skips that join and
    keeps the false positives, which suits callers whose downstream join drops them anyway.
    """
    unique_keys = keys_df.select(*on).distinct()
    if keys_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(unique_keys), list(on), "left_semi")
    candidates_df, _ = split_by_bloom_filter(rows, keys_df, on)
    return (
        candidates_df
        if only_if_cheap
        else salted_join(candidates_df, unique_keys, on, "left_semi")
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column], hot: HotKeys
) -> DataFrame:
    """Add group-level aggregates to each row, using a window, or a salted join if there are hot keys.

    If ``hot.alone`` is set the aggregates are broadcast, so each hot key should have few groups (e.g. one per month).
    """
    if not hot:
        return rows.withColumns(
            {name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()}
        )
    agg_df = rows.groupBy(*keys).agg(*(agg.alias(name) for name, agg in aggs.items()))
    return (
        rows.join(broadcast(agg_df), list(keys))
        if hot.alone
        else salted_join(rows, agg_df, keys, "inner", hot)
    )
