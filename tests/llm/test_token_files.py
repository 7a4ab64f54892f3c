"""Tests that token counts read from flat files match the lengths of the documents written."""

import base64

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from monthwise.llm.token_files import (
    TokenFormat,
    Vocabulary,
    scan_token_counts,
    write_token_files,
)
from tests.llm.prose import generate_text
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """Return a synthetic BPE vocabulary of all single bytes plus two merges."""
    tokens = [*(bytes([byte]) for byte in range(256)), b"th", b"the"]
    path = tmp_path_factory.mktemp("vocabulary") / "tiny.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    return Vocabulary.read(path)


@pytest.mark.parametrize(
    ("dtype", "block_bytes"), [("<u2", 2), ("<u2", 15), ("<u4", 64), (">u2", 10**6)]
)
def test_counts_tokens_in_documents_spanning_blocks(
    strained, tmp_path, dtype, block_bytes
):
    # Two adjacent filler tokens contain the separator's bytes, misaligned by one byte.
    separator, filler = 0x0102, 0x0201
    files = {
        "a.bin": ([0, 0, 6, 7, 150, 1, 0], 0),
        "deep/b.bin": ([3], 40),
        "c.bin": ([], 9),
        "d.bin": ([], 0),
    }
    (tmp_path / "deep").mkdir()
    expected = []
    for file_name, (lengths, tail_length) in files.items():
        tokens = []
        for ordinal, (length, terminated) in enumerate(
            [*((n, True) for n in lengths), *[(tail_length, False)][:tail_length]]
        ):
            expected.append((file_name, ordinal, len(tokens), length, terminated))
            tokens += [filler] * length + [separator] * terminated
        np.array(tokens, dtype).tofile(tmp_path / file_name)
    result = scan_token_counts(
        strained, str(tmp_path), TokenFormat(separator, dtype), block_bytes=block_bytes
    )
    assert rows(result) == sorted(expected)


def test_edge_case_documents_round_trip(frame, strained, vocabulary, tmp_path):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "the <|endoftext|> é"),
        (4, generate_text(4, 100_000)),
        (None, "th"),
        (6, "x"),
        (6, "x"),
    ]
    edge_cases += [(7, " " * 1_200_000 + "x")]
    docs = frame(
        f"{DOCS_SCHEMA}, file int, ordinal int", *((*row, 0, 0) for row in edge_cases)
    ).repartition(2)
    locations = write_token_files(docs, str(tmp_path), vocabulary)
    counts = scan_token_counts(
        strained, str(tmp_path), vocabulary.token_format(), block_bytes=50_000
    )

    def decode_document(row):
        tokens = np.fromfile(
            tmp_path / row["file"],
            "<u2",
            row["n_tokens"],
            offset=2 * row["first_token"],
        )
        return row["doc_id"], vocabulary.tokenizer().decode(tokens.tolist())

    decoded_docs = map(
        decode_document, locations.join(counts, ["file", "ordinal"], "full").collect()
    )
    assert sorted(decoded_docs, key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in edge_cases), key=str
    )


def test_failed_task_attempt_leaves_no_partial_output(
    frame, strained, vocabulary, tmp_path
):
    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch

    docs = (
        frame(DOCS_SCHEMA, *((n, "the") for n in range(200)))
        .coalesce(1)
        .mapInArrow(fail_once, DOCS_SCHEMA)
    )
    assert write_token_files(docs, str(tmp_path), vocabulary).count() == 200
    assert (
        rows(
            scan_token_counts(strained, str(tmp_path), vocabulary.token_format()),
            "n_tokens",
        )
        == [(1,)] * 200
    )


def test_empty_input(frame, strained, vocabulary, tmp_path):
    assert (
        write_token_files(frame(DOCS_SCHEMA), str(tmp_path / "new"), vocabulary).count()
        == 0
    )
    assert (
        scan_token_counts(
            strained, str(tmp_path / "new"), vocabulary.token_format()
        ).count()
        == 0
    )


def test_raises_on_file_truncated_mid_token(strained, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"abc")
    with pytest.raises(PythonException, match="middle of a 2-byte token"):
        scan_token_counts(strained, str(tmp_path), TokenFormat(0))
