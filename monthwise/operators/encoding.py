"""Encode DataFrame text columns with a user-supplied encoder."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from monthwise.functions.matrices import (
    not_null_mask,
    scatter_rows,
    to_arrow_array,
    normalize_rows,
)
from monthwise.operators.batches import extend_schema, map_batches, split_vector_batches
from monthwise.sources.schemas import DIALOG_DIM

# An encoder returns one vector per text. Its factory is called once per task to load the model.
Encoder = Callable[[list[str]], Sequence[ArrayLike]]
EncoderFactory = Callable[[], Encoder]


def code_point_encoder(dim: int = DIALOG_DIM) -> Encoder:
    """Return a placeholder for a pretrained model: L2-normalized counts of code points modulo ``dim``."""

    def encode(texts: list[str]) -> np.ndarray:
        code_points = (np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts)
        return normalize_rows(
            np.array(
                [np.bincount(p % dim, minlength=dim) for p in code_points],
                dtype=np.float64,
            )
        )

    return encode


def encode_text(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    encoder_factory: EncoderFactory,
    dim: int = DIALOG_DIM,
    element_type: str = "float",
) -> DataFrame:
    """Replace text columns with vector columns; ``column_mapping`` maps input names to output names.

    Texts are passed to the encoder without truncation or preprocessing, and a null text yields a null vector.
    The job fails if the encoder returns the wrong number of vectors or vectors whose length is not ``dim``.
    """
    passthrough_cols = [name for name in df.columns if name not in column_mapping]
    schema = extend_schema(
        df,
        passthrough_cols,
        ", ".join(f"{name} array<{element_type}>" for name in column_mapping.values()),
    )
    dtype = {"float": np.float32, "double": np.float64}[element_type]

    def encode_column(texts: pa.Array, encoder: Encoder) -> pa.Array:
        non_null_texts = texts.drop_null().to_pylist()
        vectors = encoder(non_null_texts) if non_null_texts else []
        if len(vectors) != len(non_null_texts):
            raise ValueError(
                f"The encoder returned {len(vectors)} vectors for {len(non_null_texts)} texts"
            )
        if invalid_lengths := {len(vector) for vector in vectors} - {dim}:
            raise ValueError(
                f"The encoder returned vectors of length {sorted(invalid_lengths)}, not {dim}"
            )
        matrix = np.asarray(vectors, dtype).reshape(len(non_null_texts), dim)
        return scatter_rows(to_arrow_array(matrix), not_null_mask(texts))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        for batch in split_vector_batches(batches, dim):
            encoded = [encode_column(batch[name], encoder) for name in column_mapping]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *encoded],
                names=schema.names,
            )

    return map_batches(df, encode_partition, schema)
