"""Tests for the positional index, checked against a brute-force search."""

import random

import pytest

from monthwise.llm.decontamination import PositionalIndex, drop_contaminated
from tests.llm.prose import generate_text
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string"
ITEMS_SCHEMA = "item_id bigint, text string"


def holds(words, window):
    remaining = iter(words)
    return all(word in remaining for word in window)


def brute_force_span_positions(words, item, size, slop):
    """Return the positions in minimal spans containing an item window, keyed by whether the match is exact."""
    positions = {True: set(), False: set()}
    size = min(size, len(item))
    for window in (
        item[offset : offset + size] for offset in range(len(item) - size + 1) if size
    ):
        for start in range(len(words)):
            for stop in range(start + size, min(start + size + slop, len(words)) + 1):
                span = words[start:stop]
                if (
                    holds(span, window)
                    and not holds(span[1:], window)
                    and not holds(span[:-1], window)
                ):
                    positions[len(span) == size].update(range(start, stop))
    return positions


@pytest.mark.parametrize(("size", "slop"), [(4, 0), (4, 2), (1, 1), (10, 3)])
def test_matches_equal_brute_force_across_segments_and_blocks(frame, size, slop):
    rng = random.Random(size)
    docs = [
        rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=rng.randrange(40))
        for _ in range(90)
    ]
    items = [rng.choices("abcdefg", k=length) for length in (0, 1, 2, 3, 5, 8)] + [
        ["a"] * 12,
        docs[3],
        docs[4][1:],
    ]
    items += [[*words[:5], *words[6:14]] for words in docs[10:16]]
    index = PositionalIndex.build(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, docs))), segment_bytes=300
    )
    benchmark = frame(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    expected = {
        (doc_id, item_id, exact, position)
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        for exact, positions in brute_force_span_positions(
            words, item, size, slop
        ).items()
        for position in positions
    }

    spans = index.matches(benchmark, window=size, slop=slop, block_bytes=100).collect()
    assert sorted(
        (*span[:3], position) for span in spans for position in range(*span[3:])
    ) == sorted(expected)

    def build_expected_summary(doc_id):
        doc_hits = [hit for hit in expected if hit[0] == doc_id]
        exact_hits = [hit for hit in doc_hits if hit[2]]
        counts = len({hit[3] for hit in exact_hits}), len({hit[3] for hit in doc_hits})
        return (
            doc_id,
            len(docs[doc_id]),
            *counts,
            sorted({hit[1] for hit in exact_hits}),
        )

    assert rows(index.contamination(benchmark, window=size, slop=slop)) == list(
        map(build_expected_summary, range(len(docs)))
    )


def test_matches_do_not_cross_document_boundaries(frame):
    docs = frame(
        DOCS_SCHEMA,
        (1, "x one two"),
        (2, None),
        (3, "three y"),
        (4, "One, TWO -- three!"),
    ).coalesce(1)
    assert rows(
        PositionalIndex.build(docs).matches(frame(ITEMS_SCHEMA, (7, "one two three")))
    ) == [(4, 7, True, 0, 3)]


def test_saved_index_is_reusable_across_benchmarks(frame, strained, tmp_path):
    PositionalIndex.build(
        frame(DOCS_SCHEMA, (1, "red green"), (2, "blue")), str(tmp_path)
    )
    index = PositionalIndex(strained, str(tmp_path))
    assert rows(
        index.matches(frame("item_id string, text string", ("q", "blue"))),
        "doc_id",
        "item_id",
    ) == [(2, "q")]
    assert rows(index.contamination(frame(ITEMS_SCHEMA))) == [
        (1, 2, 0, 0, []),
        (2, 1, 0, 0, []),
    ]


def test_edge_case_rows(frame):
    long_text = f"{generate_text(1, 150_000)} leaked answer"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "leaked answer"),
        (5, "nameless item"),
        (5, "nameless item"),
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, segment int, term int, key int",
        *((*row, 0, 0, 0) for row in edge_cases),
    )
    items = [
        (10, "leaked answer"),
        (10, "leaked answer"),
        (9, "answer"),
        (None, "nameless"),
        (8, None),
        (7, "?"),
    ]
    benchmark = frame(f"{ITEMS_SCHEMA}, doc_id int", *((*item, 0) for item in items))
    assert rows(
        PositionalIndex.build(docs, segment_bytes=1000).contamination(benchmark)
    ) == [
        (None, 2, 2, 2, [9, 10]),
        (1, 0, 0, 0, []),
        (2, 0, 0, 0, []),
        (3, 150_002, 2, 2, [9, 10]),
        *[(5, 2, 1, 1, [])] * 2,
    ]
    assert rows(drop_contaminated(docs, benchmark)) == [
        (1, None, 0, 0, 0),
        (2, "", 0, 0, 0),
    ]


def test_empty_input(frame):
    assert (
        PositionalIndex.build(frame(DOCS_SCHEMA))
        .contamination(frame(ITEMS_SCHEMA, (1, "a b")))
        .count()
        == 0
    )
