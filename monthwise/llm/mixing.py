"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered pseudo-randomly by hash, and a prefix sum gives each document's word offset
within its source. The mixture takes as many full epochs as the source's budget allows, then one partial epoch that
ends at the exact word where the budget runs out. Only keys and word counts are sorted, never the texts.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    least,
    lit,
    min_by,
    regexp_extract_all,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from monthwise.functions.columns import ColumnOrName
from monthwise.llm.joins import skew_safe_join
from monthwise.llm.texts import NON_WHITESPACE, map_texts, split_words
from monthwise.operators.batches import extend_schema, map_batches
from monthwise.session import materialize

# Takes a DataFrame with one row per ``source`` and its ``source_size``, and adds a non-negative ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_MAX_PUSHDOWN_IDS = 1_000


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign each source its listed weight. Unlisted sources get weight 0 and are excluded from the mixture."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code-point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(
            sources.withColumn("weight", lit(1)), [asc_nulls_last("source")], "weight"
        )
        cycle = lit([float(weight) for weight in weights])
        return ranked.withColumn(
            "weight", cycle[(col("before") % len(weights)).cast("int")]
        ).drop("before")

    return add_weights


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col``. ``df`` is read twice, so it should be materialized.

    Rows are range-partitioned and sorted, and each partition is offset by the total of the preceding partitions.
    """
    # Use the input partition id as the last range key so that identical rows can still be split across partitions.
    partitioned = df.withColumn("range", spark_partition_id()).repartitionByRange(
        *order_by, "range"
    )
    partitioned = materialize(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    totals = dict(sorted(partitioned.groupBy("range").agg(F.sum(value_col)).collect()))
    offsets = dict(zip(totals, accumulate(totals.values(), initial=0)))

    def add_prefix_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in filter(len, batches):
            values = batch[value_col].to_numpy().astype(np.int64)
            prefix_sums = (
                offsets[batch["range"][0].as_py()]
                + running_total
                + np.cumsum(values)
                - values
            )
            running_total += values.sum()
            yield batch.drop_columns("range").append_column(
                "before", pa.array(prefix_sums)
            )

    return map_batches(
        partitioned, add_prefix_sums, extend_schema(df, df.columns, "before bigint")
    )


class Mixture:
    """A weighted mixture of ``docs`` (``doc_id``, ``text``, ``source``) with ``share`` times their total word count.

    The word budget is split across sources by weight. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight, so the mixture is smaller only if all sources are exhausted.
    Words are split on ASCII whitespace. Null and blank texts have no words and are never sampled. Null is a valid
    source, each row is a separate document regardless of its id, and empty input gives an empty mixture. The result
    is deterministic for a given ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        *,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "share must not be negative and max_epochs must be positive"
            )
        self._docs = docs
        self._lot = struct(
            xxhash64(lit(seed), "doc_id", "text").alias("hash"), "doc_id"
        ).alias("lot")

        def count_words(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [split_words(batch["text"], NON_WHITESPACE).counts()]

        doc_sizes = materialize(
            map_texts(
                docs.select("source", self._lot, "text"),
                "text",
                count_words,
                "size bigint",
            )
        )
        doc_offsets = with_prefix_sum(doc_sizes, ["source", "lot"], "size")
        sources = doc_offsets.groupBy("source").agg(
            F.min("before").alias("start"), F.sum("size").alias("source_size")
        )
        sources = materialize(weighting(materialize(sources)))
        targets = sources.select(
            _source_join_key(),
            "start",
            "source_size",
            _target_word_count(sources, share, max_epochs),
        )
        self._plan = (
            skew_safe_join(
                doc_offsets.select("*", _source_join_key()), targets, ["source_key"]
            )
            .withColumn("budget", F.round("target").cast("bigint"))
            .withColumn("epochs", expr("budget DIV greatest(source_size, 1)"))
            .withColumn(
                "extra",
                expr(
                    "greatest(0, least(size, budget - epochs * source_size - (before - start)))"
                ),
            )
        )

    def plan(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        taken = (col("epochs") * col("size") + col("extra")).alias("taken")
        return self._plan.select(
            "lot.doc_id", "size", "source_size", "target", taken, "source"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per document and 0-based ``epoch``.

        If a source's budget ends inside a document, its ``text`` is cut after that word and the row is flagged
        ``truncated``. Input columns named ``epoch`` or ``truncated`` are replaced.
        """
        cutoff_key = F.max(when(col("extra") > 0, col("lot"))).alias("last_lot")
        cutoffs = materialize(
            self._plan.groupBy("source_key").agg(
                F.max("epochs").alias("whole_epochs"), cutoff_key
            )
        )
        joined = skew_safe_join(
            self._docs.select(_source_join_key(), self._lot, struct("*").alias("row")),
            cutoffs,
            ["source_key"],
        )
        full_docs = (
            joined.withColumn("copies", expr("whole_epochs + if(lot < last_lot, 1, 0)"))
            .filter((col("copies") > 0) & col("row.text").rlike(_WORD_CHAR_PATTERN))
            .selectExpr(
                "row", "explode(sequence(0, copies - 1)) AS epoch", "false AS truncated"
            )
        )

        # Duplicate rows share a sort key (``lot``), so the number sampled at the cutoff must come from the plan.
        representative = min_by("row", xxhash64(to_json("row"))).alias("row")
        cutoff_rows = (
            joined.filter(_cutoff_prefilter(cutoffs))
            .filter("lot = last_lot")
            .groupBy("source_key")
            .agg(representative)
        )
        cutoff_plan = skew_safe_join(
            self._plan.filter("extra > 0"), cutoffs, ["source_key"]
        ).filter("lot = last_lot")
        truncated = col("extra") < col("size")
        text = when(truncated, _first_words(col("row.text"), col("extra"))).otherwise(
            col("row.text")
        )
        cutoff_docs = cutoff_plan.join(cutoff_rows, "source_key").select(
            col("row").withField("text", text), "epochs", truncated
        )

        doc_columns = [
            col("row")[name].alias(name)
            for name in self._docs.drop("epoch", "truncated").columns
        ]
        return full_docs.union(cutoff_docs).select(*doc_columns, "epoch", "truncated")


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return to_json(array("source")).alias("source_key")


def _cutoff_prefilter(cutoffs: DataFrame) -> Column:
    """Build a pushdown filter on the cutoff documents' ids, or a no-op if there are too many or any is null."""
    ids = [
        row[0]
        for row in cutoffs.filter("last_lot IS NOT NULL")
        .select("last_lot.doc_id")
        .take(_MAX_PUSHDOWN_IDS + 1)
    ]
    return (
        lit(True)
        if len(ids) > _MAX_PUSHDOWN_IDS or None in ids
        else col("row.doc_id").isin(ids)
    )


def _target_word_count(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute target word counts by water-filling, redistributing exhausted sources' shortfall to the others."""
    capacity = (col("source_size") * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        exhausted = capacity < words_per_weight * col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(exhausted, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~exhausted, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return least(capacity, words_per_weight * col("weight")).alias("target")
        words_per_weight = next_words_per_weight


def _first_words(text: Column, count: Column) -> Column:
    words = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*{_WORD_CHAR_PATTERN}+"), 0
    )
    return array_join(F.slice(words, 1, count.cast("int")), "")
