"""Tests that document-key joins match the same rows under every join strategy and shuffle little text."""

import pytest

from monthwise.llm.joins import (
    drop_by_document_key,
    with_document_key,
    select_one_per_document_key,
)
from monthwise.operators import skew
from tests.llm.prose import generate_text
from tests.support import collect_stage_metrics, rows

DOCS_SCHEMA = "doc_id bigint, text string, _word int, _bits int, id_hash int"


@pytest.mark.parametrize(
    "limit", [1_000, 2, 0], ids=["broadcast", "sifted", "shuffled"]
)
def test_matches_exactly_the_listed_documents(frame, monkeypatch, limit):
    def make_docs_df(documents):
        return frame(DOCS_SCHEMA, *((*document, 0, 0, 0) for document in documents))

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    matched = [
        (None, "nameless"),
        (1, None),
        *((n, generate_text(n, 3)) for n in range(100)),
    ]
    unmatched = [
        (None, None),
        (1, ""),
        (1, ""),
        *((n, generate_text(n, 4)) for n in range(50, 300)),
    ]
    docs = make_docs_df(matched + unmatched + matched[:1] * 150)
    keys_df = with_document_key(make_docs_df(matched))
    assert rows(drop_by_document_key(docs, keys_df)) == rows(make_docs_df(unmatched))
    assert rows(select_one_per_document_key(docs, keys_df)) == rows(
        make_docs_df(matched)
    )


def test_prefilter_reduces_shuffle_bytes(strained, monkeypatch):
    docs = strained.range(20_000).selectExpr(
        "id AS doc_id", "sha2(string(id), 512) || sha2(string(-id), 512) AS text"
    )
    keys_df = with_document_key(docs.filter("doc_id % 20 = 0"))

    def measure_shuffle_bytes(max_broadcast_rows):
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
        stages = collect_stage_metrics(
            strained, lambda: drop_by_document_key(docs, keys_df).toArrow()
        )
        return sum(stage.bytes_shuffled for stage in stages)

    assert measure_shuffle_bytes(100) < measure_shuffle_bytes(0) / 8
