"""Detect benchmark contamination in a corpus using a persisted positional inverted index.

The index is partitioned by document: each *segment* holds the posting lists for a few megabytes of text. Building it
requires no shuffle, frequent terms are spread across all segments, and a search shuffles only the posting lists of
terms in the benchmark. The index is benchmark-independent, so it can be built once and reused.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from monthwise.llm.joins import drop_by_document_key, with_document_key
from monthwise.llm.postings import (
    PostingLists,
    Windows,
    build_inverted_index,
    merge_overlapping_spans,
)
from monthwise.llm.texts import map_text_batches, split_words, split_text_batches
from monthwise.llm.varints import pack_lists, unpack_lists
from monthwise.operators.batches import extend_schema
from monthwise.session import create_scratch_dir
from monthwise.sources.tables import Table

SEGMENT_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

# Sentinel term that cannot collide with a word. Its posting list stores the end position of each document.
_DOCUMENT_SEPARATOR = ""
_DOCUMENT_KEY = ["segment", "ordinal"]


class PositionalIndex:
    """An index stored as a table with one row per segment and term, plus one null-term row per document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = Table(spark, path).read()

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index ``docs`` (``doc_id``, ``text``) and write the result to ``path``, or to a scratch directory.

        Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null text has no words, and
        a text larger than ``segment_bytes`` gets its own segment.
        """
        fields = (
            "segment bigint, ordinal bigint, n_words bigint, term string, gaps binary"
        )
        schema = extend_schema(docs, ["doc_id"], fields).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def make_batch(segment: int, num_rows: int, **columns) -> pa.RecordBatch:
            nulls = {
                field.name: pa.nulls(num_rows, field.type) for field in arrow_schema
            }
            return pa.record_batch(
                nulls | columns | {"segment": np.full(num_rows, segment)}
            ).cast(arrow_schema)

        def index_segment(
            segment: int, batch: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            words = split_words(batch["text"])
            terms, gaps = build_inverted_index(words.terms)
            ordinals = np.arange(len(batch))
            doc_lengths = pack_lists(words.counts(), np.array([0, len(batch)]))
            yield make_batch(
                segment,
                len(batch),
                doc_id=batch["doc_id"],
                ordinal=ordinals,
                n_words=words.counts(),
            )
            yield make_batch(segment, 1, term=[_DOCUMENT_SEPARATOR], gaps=doc_lengths)
            yield make_batch(segment, len(terms), term=terms, gaps=gaps)

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_segment = TaskContext.get().partitionId() << 32
            for segment, batch in enumerate(
                split_text_batches(batches, "text", segment_bytes), first_segment
            ):
                yield from index_segment(segment, batch)

        spark = docs.sparkSession
        path = path or create_scratch_dir(spark)
        Table(spark, path, codec="zstd").replace(
            map_text_batches(docs.select("doc_id", "text"), index_partition, schema)
        )
        return cls(spark, path)

    def matches(
        self,
        benchmark: DataFrame,
        *,
        window: int = 10,
        slop: int = 2,
        block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Find the passages that match an item in ``benchmark`` (``item_id``, ``text``).

        A window is ``window`` consecutive words of an item, or the whole item if shorter; items without words have no
        windows. An exact match has the words adjacent, and a proximity match has them in order with at most ``slop``
        other words in between. Overlapping matches with the same item and match type are merged. Returns ``doc_id``,
        ``item_id``, ``exact``, and the zero-based word positions ``start`` (inclusive) and ``stop`` (exclusive).
        """
        spans = self._spans(benchmark, window, slop, block_bytes)
        return (
            self._documents()
            .join(spans, _DOCUMENT_KEY)
            .select("doc_id", "item_id", "exact", "start", "stop")
        )

    def contamination(
        self,
        benchmark: DataFrame,
        *,
        window: int = 10,
        slop: int = 2,
        block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Aggregate ``matches`` for every indexed document, including uncontaminated ones.

        Returns ``doc_id``, ``n_words``, the number of words in exact matches (``n_hit``) and in any match (``n_near``),
        and the sorted ``item_ids`` with exact matches. Items that share an id count as one. Items with a null id add
        to the word counts but are not listed. With an empty benchmark, no document is contaminated.
        """
        span = struct("start", "stop")
        match_stats = (
            self._spans(benchmark, window, slop, block_bytes)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                _count_covered_positions(collect_set(when(col("exact"), span))).alias(
                    "n_hit"
                ),
                _count_covered_positions(collect_set(span)).alias("n_near"),
                sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                    "item_ids"
                ),
            )
        )
        return (
            self._documents()
            .join(match_stats, _DOCUMENT_KEY, "left")
            .fillna(0, ["n_hit", "n_near"])
            .select(
                "doc_id",
                "n_words",
                "n_hit",
                "n_near",
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )

    def _documents(self) -> DataFrame:
        return self._rows.where("term IS NULL").select(
            *_DOCUMENT_KEY, "doc_id", "n_words"
        )

    def _spans(
        self, benchmark: DataFrame, window: int, slop: int, block_bytes: int
    ) -> DataFrame:
        """Search for benchmark items in blocks of about ``block_bytes``, each small enough to send to every task."""
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        items = benchmark.select("item_id", "text").where(col("text") != "")
        num_blocks = max(
            1,
            math.ceil(
                (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
            ),
        )
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_spans = (
            self._search(items.where(block_id == i).distinct(), window, slop)
            for i in range(num_blocks)
        )
        return reduce(DataFrame.unionByName, block_spans)

    def _search(self, block: DataFrame, window: int, slop: int) -> DataFrame:
        spark = block.sparkSession
        items = block.toArrow()
        windows = Windows.of(split_words(items["text"].combine_chunks()), window)
        item_ids = items["item_id"]
        query_terms = pa.table(
            {
                "term": pa.concat_arrays(
                    [pa.array([_DOCUMENT_SEPARATOR]), windows.vocabulary]
                )
            }
        )
        posting_rows = self._rows.join(
            broadcast(spark.createDataFrame(query_terms)), "term", "left_semi"
        )
        fields = (
            "segment bigint, ordinal bigint, exact boolean, start bigint, stop bigint"
        )

        def search(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, windows, item_ids, slop)

        segments = posting_rows.select("segment", "term", "gaps").groupBy("segment")
        return segments.applyInArrow(search, extend_schema(block, ["item_id"], fields))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Drop documents that contain an exact match for any benchmark window, preserving all columns."""
    return drop_by_document_key(
        docs,
        PositionalIndex.build(with_document_key(docs)).matches(
            benchmark, window=window, slop=0
        ),
    )


def _search_segment(
    posting_rows: pa.Table, windows: Windows, item_ids: pa.ChunkedArray, slop: int
) -> pa.Table:
    segment = posting_rows["segment"][0].as_py()
    is_word = pc.not_equal(posting_rows["term"], _DOCUMENT_SEPARATOR)
    doc_lengths, _ = unpack_lists(
        posting_rows["gaps"].filter(pc.invert(is_word)).combine_chunks()
    )
    doc_ends = np.cumsum(doc_lengths)
    posting_rows = posting_rows.filter(is_word)
    term_ids = pc.index_in(posting_rows["term"], windows.vocabulary).to_numpy()
    postings = PostingLists(
        term_ids, posting_rows["gaps"].combine_chunks(), len(windows.vocabulary)
    )

    spans = [np.empty((0, 3), np.int64)]
    for window_ids, starts, stops in postings.find(windows, slop):
        match_keys = 2 * windows.texts[window_ids] + (
            stops - starts == windows.lengths[window_ids]
        )
        in_one_document = (
            stops <= doc_ends[np.searchsorted(doc_ends, starts, side="right")]
        )
        spans.append(
            merge_overlapping_spans(
                np.column_stack([match_keys, starts, stops])[in_one_document]
            )
        )
    match_keys, starts, stops = merge_overlapping_spans(np.concatenate(spans)).T
    ordinals = np.searchsorted(doc_ends, starts, side="right")
    doc_starts = np.append(0, doc_ends)[ordinals]
    ids = {
        "item_id": item_ids.take(match_keys // 2),
        "segment": np.full(len(match_keys), segment),
        "ordinal": ordinals,
    }
    return pa.table(
        ids
        | {
            "exact": match_keys % 2 == 1,
            "start": starts - doc_starts,
            "stop": stops - doc_starts,
        }
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def make_state(count: Column, max_stop: Column) -> Column:
        return struct(
            count.cast("bigint").alias("words"), max_stop.cast("bigint").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        return make_state(
            acc["words"] + max_stop - greatest(acc["reach"], span["start"]), max_stop
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), add_span)["words"]
