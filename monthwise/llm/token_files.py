"""Per-document token counts for flat, unindexed token files.

A token file contains only token ids, with an end-of-document separator after each document. Blocks are scanned for
separators independently. A prefix scan over each block's last separator position then gives the start of each block's
first document, even if that document spans many blocks.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    size,
)

from monthwise.llm.joins import skew_safe_join
from monthwise.llm.texts import map_text_batches, decode_texts, split_text_batches
from monthwise.operators.batches import extend_schema, map_batches
from monthwise.session import materialize
from monthwise.sources.blobs import (
    BLOCK_BYTES,
    split_into_blocks,
    list_files,
    new_file,
    open_file,
    prepare_output_dir,
    get_task_file_name,
)

# Pre-tokenization pattern of the common byte-level BPE vocabularies. The only difference is that whitespace runs longer
# than 65,536 characters are split, because the regex engine has a backtracking limit.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype of the stored ids."""

    separator: int
    dtype: str = "<u2"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. The separator id is the highest rank plus one, so no text can encode to it."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file, in which each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tokenizer(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def token_format(self) -> TokenFormat:
        separator = max(self.ranks.values()) + 1
        return TokenFormat(separator, "<u2" if separator < 2**16 else "<u4")


def write_token_files(
    docs: DataFrame, output_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write one flat file per partition to a new or empty ``output_dir``.

    Returns each row's ``doc_id``, ``file`` and ``ordinal`` within that file, but no offset or length. A null or empty
    text is written as just a separator. Duplicate rows are all written, and empty input produces no files.
    """
    output_dir = prepare_output_dir(docs.sparkSession, output_dir)
    token_format = vocabulary.token_format()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_text_batches(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        encode = vocabulary.tokenizer().encode_to_numpy
        file_name = get_task_file_name(".bin")
        num_written = 0
        separator = np.array([token_format.separator], np.uint32)
        with new_file(output_dir, file_name) as stream:
            for batch in chain([first_batch], batches):
                token_arrays = (
                    ids
                    for text in decode_texts(batch["text"])
                    for ids in (encode(text), separator)
                )
                stream.write(
                    np.concatenate(list(token_arrays))
                    .astype(token_format.dtype)
                    .tobytes()
                )
                locations = {
                    "file": [file_name] * len(batch),
                    "ordinal": num_written + np.arange(len(batch)),
                }
                num_written += len(batch)
                yield pa.record_batch({"doc_id": batch["doc_id"], **locations})

    schema = extend_schema(docs, ["doc_id"], "file string, ordinal bigint")
    return materialize(
        map_text_batches(docs.select("doc_id", "text"), write_partition, schema)
    )


def scan_token_counts(
    spark: SparkSession,
    input_dir: str,
    token_format: TokenFormat,
    *,
    pattern: str = "*.bin",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``file``, zero-based ``ordinal`` and ``first_token``, ``n_tokens`` and ``closed`` flag.

    Separators are not counted, so two consecutive separators delimit an empty document. Tokens after a file's last
    separator form an unterminated document (``closed`` is false). Empty files and directories produce no rows; a file
    truncated in the middle of a token id raises an error.
    """
    itemsize = np.dtype(token_format.dtype).itemsize
    blocks = split_into_blocks(
        list_files(spark, input_dir, pattern),
        max(itemsize, block_bytes - block_bytes % itemsize),
    )

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_document_ends(block, token_format)
            for batch in batches
            for block in batch.to_pylist()
        )

    doc_ends = materialize(
        map_batches(
            blocks,
            scan_blocks,
            "file string, block bigint, tokens bigint, ends array<bigint>",
        )
    )
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = doc_ends.selectExpr(
        "file", "block", "size(ends) AS documents", "array_max(ends) AS last_end"
    ).select(
        "file",
        "block",
        coalesce(F.sum("documents").over(preceding_blocks), lit(0)).alias(
            "first_ordinal"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias(
            "previous_end"
        ),
    )
    spans = arrays_zip(
        concat(array("previous_end"), "ends").alias("after"), col("ends").alias("end")
    )
    return (
        skew_safe_join(doc_ends, block_offsets, ["file", "block"])
        .select(
            "file",
            "tokens",
            "first_ordinal",
            posexplode(F.slice(spans, 1, size("ends"))).alias("nth", "span"),
        )
        .selectExpr(
            "file",
            "first_ordinal + nth AS ordinal",
            "span.after + 1 AS first_token",
            "span.end - span.after - 1 AS n_tokens",
            "span.end < tokens AS closed",
        )
    )


def _find_document_ends(block: dict, token_format: TokenFormat) -> pa.RecordBatch:
    """Return the token positions where documents end in a block. An unterminated document ends at EOF."""
    itemsize = np.dtype(token_format.dtype).itemsize
    if block["size"] % itemsize:
        raise ValueError(
            f"{block['path']} ends in the middle of a {itemsize}-byte token id"
        )
    with open_file(block["path"]) as file:
        tokens = np.frombuffer(
            file.read_at(block["stop"] - block["start"], block["start"]),
            token_format.dtype,
        )
    ends = np.flatnonzero(tokens == token_format.separator)
    if block["stop"] == block["size"] and tokens[-1] != token_format.separator:
        ends = np.append(ends, len(tokens))
    block_metadata = {
        "file": [block["file"]],
        "block": [block["start"]],
        "tokens": [block["size"] // itemsize],
    }
    return pa.record_batch(
        block_metadata | {"ends": [ends + block["start"] // itemsize]}
    )
