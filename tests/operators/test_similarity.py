"""Tests for encoding text as vectors."""

from math import nan, sqrt

import numpy as np
import pytest
from pyspark.errors import PythonException
from monthwise.operators.encoding import encode_text
from tests.support import rows


def test_custom_encoder_receives_untruncated_text(frame):
    texts_df = frame("text string", (" a\n" * 50_000,), ("",), (None,))
    encoded_df = encode_text(
        texts_df,
        {"text": "v"},
        lambda: lambda texts: [[len(text)] for text in texts],
        1,
    )
    assert rows(encoded_df) == [(None,), ([0],), ([150_000],)]


@pytest.mark.parametrize(
    ("vectors", "complaint"), [([], "0 vectors for 1 texts"), ([[1, 2]], "length")]
)
def test_invalid_encoder_output_fails_job(frame, vectors, complaint):
    with pytest.raises(PythonException, match=complaint):
        encode_text(
            frame("text string", ("a",)), {"text": "v"}, lambda: lambda _: vectors, 1
        ).collect()
