"""Fixity audit of replicated WARC archives using Merkle trees.

Each file has one tree, whose leaves are its records. Leaves are grouped into fixed-size offset ranges, and each higher
level merges ``fanout`` adjacent ranges, up to a single root. The tree structure depends only on offsets, so replicas
can be compared node by node, descending only into the subtrees whose digests differ.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from monthwise.llm.joins import skew_safe_join
from monthwise.llm.warc import FILE_PATTERN, verify_record, hash_records
from monthwise.operators.batches import extend_schema, map_batches
from monthwise.session import materialize
from monthwise.sources.blobs import (
    BLOCK_BYTES,
    split_into_blocks,
    list_files,
    open_file,
)
from monthwise.sources.files import Files

RANGE_BYTES = 2**18
FANOUT = 32


class ReplicaMerkleTrees:
    """Materialized Merkle trees of the WARC files in two or more ``replicas``, given as a name-to-folder mapping.

    Files are matched by their name within the folder; an empty file is treated as missing. Every byte is read once, in
    blocks of ``block_bytes``, so large files and records do not have to fit in a single task's memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        replicas: Mapping[str, str],
        *,
        range_bytes: int = RANGE_BYTES,
        fanout: int = FANOUT,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if len(replicas) < 2 or fanout < 2 or range_bytes < 1:
            raise ValueError(
                "An audit needs two replicas, a fanout of two and a positive range size at least"
            )
        self._folders = {
            name: Files(spark, folder).qualified() for name, folder in replicas.items()
        }
        listings = (
            list_files(spark, path, FILE_PATTERN).withColumn("replica", lit(name))
            for name, path in replicas.items()
        )
        files = reduce(DataFrame.unionByName, listings)
        max_file_size = files.agg(F.max("size")).first()[0] or 0

        # Level 0 holds the records; a node at level n + 1 spans ``self._spans[n]`` bytes from its ``offset``.
        self._spans = [range_bytes]
        while self._spans[-1] < max_file_size:
            self._spans.append(self._spans[-1] * fanout)
        leaf_schema = (
            "replica string, file string, offset bigint, length bigint, digest binary"
        )
        self._levels = [
            materialize(
                map_batches(
                    split_into_blocks(files, block_bytes), _hash_blocks, leaf_schema
                )
            )
        ]
        for span in self._spans:
            self._levels.append(
                materialize(_build_parent_nodes(self._levels[-1], span))
            )

    def roots(self) -> DataFrame:
        """Return the hex-encoded ``root`` digest for each ``replica`` and ``file``."""
        return self._levels[-1].select(
            "replica", "file", lower(F.hex("digest")).alias("root")
        )

    def differences(self) -> DataFrame:
        """Return one row per replica for each ``file`` and ``offset`` where the replicas' records differ.

        ``status`` is ``missing`` (no record starts at the offset), ``damaged`` (the record fails its checksum or
        length validation), ``moved`` (all replicas have it, at different offsets) or ``intact``. ``length``,
        ``sha256`` and ``target_uri`` describe the replica's record. ``copies`` counts the replicas with identical
        bytes, which allows a majority vote on corruption that no checksum covers, such as in an uncompressed record's
        header. The result is empty if the replicas are identical or all empty.
        """
        candidates = self._levels[-1]
        for span, children in zip(reversed(self._spans), reversed(self._levels[:-1])):
            mismatched_parents = self._disputed(candidates).toDF("file", "parent")
            candidates = skew_safe_join(
                children.withColumn("parent", _range_start(span)),
                mismatched_parents,
                ["file", "parent"],
                "left_semi",
            )
        candidates = materialize(candidates.drop("parent"))
        mismatched_offsets = materialize(self._disputed(candidates))
        records = skew_safe_join(
            candidates, mismatched_offsets, ["file", "offset"], "left_semi"
        )

        copy_counts = records.groupBy("file", "digest").agg(
            size(collect_set("replica")).alias("copies")
        )
        verified = _verify_records(
            skew_safe_join(records, copy_counts, ["file", "digest"]), self._folders
        )
        expected = mismatched_offsets.withColumn(
            "replica", explode(lit(list(self._folders)))
        )
        status = (
            when(col("digest").isNull(), "missing")
            .when(~col("sound"), "damaged")
            .when(col("copies") == len(self._folders), "moved")
            .otherwise("intact")
        )
        sha256 = lower(F.hex("digest")).alias("sha256")
        report = expected.join(
            verified, ["file", "offset", "replica"], "left"
        ).withColumn("status", status)
        return report.select(
            "file",
            "offset",
            "replica",
            "status",
            "length",
            sha256,
            "target_uri",
            "copies",
        )

    def _disputed(self, nodes: DataFrame) -> DataFrame:
        """Return the (file, offset) pairs where a replica is missing the node or the digests differ."""
        is_mismatch = (count("*") < len(self._folders)) | (
            F.min("digest") != F.max("digest")
        )
        return (
            nodes.groupBy("file", "offset")
            .agg(is_mismatch.alias("differs"))
            .where("differs")
            .drop("differs")
        )


def _range_start(span: int) -> Column:
    return col("offset") - col("offset") % span


def _build_parent_nodes(nodes: DataFrame, span: int) -> DataFrame:
    """Build one parent per range of ``span`` bytes by hashing its children's offsets and digests in offset order."""
    children = sort_array(
        collect_list(concat(lpad(F.hex("offset"), 16, "0"), F.hex("digest")))
    )
    ranges = nodes.groupBy("replica", "file", _range_start(span).alias("parent"))
    parents = ranges.agg(unhex(sha2(array_join(children, ""), 256)).alias("digest"))
    return parents.withColumnRenamed("parent", "offset")


def _hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        with open_file(block["path"]) as file:
            records = list(
                hash_records(
                    file, block["file"].endswith(".gz"), block["start"], block["stop"]
                )
            )
        if records:
            key_cols = [
                [block["replica"]] * len(records),
                [block["file"]] * len(records),
            ]
            yield pa.record_batch(
                [*key_cols, *zip(*records)],
                names=["replica", "file", "offset", "length", "digest"],
            )


def _verify_records(records: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """Re-read only the given records, adding ``target_uri`` and ``sound`` (whether their integrity checks pass)."""
    schema = extend_schema(records, records.columns, "target_uri string, sound boolean")
    arrow_schema = to_arrow_schema(schema)
    file_key = itemgetter("replica", "file")

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(batch.to_pylist(), key=file_key)
            for (replica, file_name), file_rows in groupby(rows, file_key):
                with open_file(f"{folders[replica]}/{file_name}") as file:
                    for row in file_rows:
                        result = verify_record(
                            file,
                            file_name.endswith(".gz"),
                            row["offset"],
                            row["length"],
                        )
                        row["target_uri"], row["sound"] = result
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return map_batches(records, verify_batches, schema)
