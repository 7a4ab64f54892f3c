"""Utilities for tokenizing text and processing it with NumPy and Arrow in size-bounded batches."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.operators.batches import extend_schema, map_batches

BATCH_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 * 2**20


def _build_translation_table(word_chars: str) -> bytes:
    """Build a byte table that lowercases A-Z and maps every ASCII character not in ``word_chars`` to a space."""
    return bytes(
        byte if byte > 127 or chr(byte) in word_chars else ord(" ")
        for byte in range(256)
    ).lower()


# Translation tables that define word characters. Non-ASCII characters always count as word characters.
LETTERS = _build_translation_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)
NON_WHITESPACE = bytes(range(256)).lower()


class TokenizedTexts(NamedTuple):
    """The words of several texts in one flat array. The words of text ``i`` are ``terms[bounds[i]:bounds[i + 1]]``."""

    terms: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def to_normalized_bytes(texts: pa.Array, alphabet: bytes) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes translated by ``alphabet``, and the text offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[bounds[0] : bounds[-1]].to_pybytes().translate(alphabet),
        bounds - bounds[0],
    )


def split_words(
    texts: pa.Array, alphabet: bytes = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of ``alphabet`` characters, lowercasing A-Z. Nulls produce no words."""
    data, bounds = to_normalized_bytes(texts, alphabet)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(bounds), pa.py_buffer(data)
    )
    trimmed = pc.ascii_trim_whitespace(normalized)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return TokenizedTexts(
        word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)
    )


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Decode each text to a Python string. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks of at most ``max_bytes`` bytes of text. A single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, max_bytes))
        # Workers are reused across tasks, so Arrow's memory pool would otherwise stay at its peak size.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``map_batches`` on text rows, setting a small Arrow batch size on the session unless one is configured.

    Spark's default suits narrow rows. Text rows fill that limit, and each task then holds several copies off-heap.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)
    return map_batches(df, func, schema)


def map_texts(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    fields: str,
) -> DataFrame:
    """Replace ``text_col`` with ``fields``, without a shuffle. ``compute`` returns one sequence per field."""
    passthrough_cols = [name for name in df.columns if name != text_col]
    schema = extend_schema(df, passthrough_cols, fields)
    field_types = to_arrow_schema(schema).types[len(passthrough_cols) :]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, text_col):
            new_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(batch), field_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *new_columns],
                names=schema.names,
            )

    return map_text_batches(df, process_batches, schema)
