"""Join operator results back to documents while shuffling as little text as possible.

Small result sets are broadcast. For larger ones, a Bloom filter rules out most non-matching documents without a
shuffle, and only the remaining candidates are shuffled. All text is shuffled, once, only when the result set is too
large even for the Bloom filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, min_by, struct, to_json, xxhash64

from monthwise.operators import skew
from monthwise.session import materialize

# Hashes are never null. The id comes first so that Bloom filtering and hot-key detection avoid hashing the text.
_DOCUMENT_KEY = ["id_hash", "text_hash"]


def can_broadcast(df: DataFrame, width: int = 1) -> bool:
    """Return whether a materialized DataFrame fits the broadcast limit, counting each row as ``width`` narrow rows."""
    return df.count() * width <= skew.MAX_BROADCAST_ROWS


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Join a possibly skewed ``left`` to a smaller ``right``, by broadcast if it fits and by salted join otherwise."""
    right = materialize(right)
    if can_broadcast(right, width):
        return left.join(broadcast(right), list(on), how)
    return skew.salted_join(left, right, on, how)


def document_key() -> Column:
    """Return a key that identifies a document even if ``doc_id`` is null or not unique. Duplicate rows share a key."""
    return struct(F.col("doc_id").alias("id"), xxhash64("text").alias("hash"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with ``document_key``, for operators whose output is passed to ``drop_by_document_key``."""
    return docs.withColumn("doc_id", document_key())


def drop_by_document_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the documents whose document key appears in ``keys_df.doc_id``, preserving all columns."""
    return _join_on_document_key(docs, keys_df, "left_anti").select("row.*")


def select_one_per_document_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deterministically select one row of ``docs`` for each document key in ``keys_df.doc_id``."""
    selected_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return (
        _join_on_document_key(docs, keys_df, "left_semi")
        .groupBy(*_DOCUMENT_KEY)
        .agg(selected_row)
        .select("row.*")
    )


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    def to_join_keys(doc_key: Column) -> list[Column]:
        return [
            col.alias(name)
            for col, name in zip(
                [xxhash64(doc_key["id"]), doc_key["hash"]], _DOCUMENT_KEY
            )
        ]

    keyed_docs = docs.select(*to_join_keys(document_key()), struct("*").alias("row"))
    distinct_keys = materialize(
        keys_df.select(*to_join_keys(F.col("doc_id"))).distinct()
    )
    if can_broadcast(distinct_keys):
        return keyed_docs.join(broadcast(distinct_keys), _DOCUMENT_KEY, how)
    candidates, unmatched = skew.split_by_bloom_filter(
        keyed_docs, distinct_keys, _DOCUMENT_KEY[:1]
    )
    joined = skew.salted_join(candidates, distinct_keys, _DOCUMENT_KEY, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined
