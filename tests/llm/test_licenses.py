"""Tests for the suffix automaton, checked against substring search, and the license scan that uses it."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.llm import license_texts
from monthwise.llm.license_texts import NOTICES, TEMPLATES, LicenseTemplate
from monthwise.llm.licenses import scan_licenses
from monthwise.llm.suffix_automaton import SuffixAutomaton
from tests.llm.prose import generate_text
from tests.support import get_physical_plan, rows

DOCS_SCHEMA = "doc_id bigint, text string"
TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def get_findings(frame, texts, *templates, **options):
    result = scan_licenses(
        frame(DOCS_SCHEMA, *enumerate(texts)).coalesce(1), *templates, **options
    ).collect()
    return [row["findings"] for row in result]


def filter_notices(findings):
    return [
        finding for finding in findings if TEMPLATES[finding["template"]] in NOTICES
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=30)
)
def test_matching_statistics_equal_substring_search(sequences, text):
    prefixes = {
        (n, end): sequence[:end]
        for n, sequence in enumerate(sequences)
        for end in range(len(sequence) + 1)
    }

    def find_end_positions(substring):
        return [
            position
            for position, prefix in prefixes.items()
            if prefix[-len(substring) :] == substring
        ]

    automaton = SuffixAutomaton(sequences, min_match=2)
    state = length = 0
    for stop, token in enumerate(text, 1):
        state, length = automaton.step(state, length, token)
        assert length == max(
            (
                size
                for size in range(1, stop + 1)
                if find_end_positions(text[stop - size : stop])
            ),
            default=0,
        )
        assert length < 2 or automaton.ends[state] == find_end_positions(
            text[stop - length : stop]
        )
        full_matches = {
            n for n in automaton.wholes[state] if len(sequences[n]) <= length
        }
        assert full_matches == {
            n
            for n, sequence in enumerate(sequences)
            if text[:stop][-len(sequence) :] == sequence
        }


def test_distinguishes_similar_notices(frame):
    findings_by_doc = get_findings(
        frame,
        [
            f"{generate_text(1, 10)} {notice.text.upper()} {generate_text(2)}"
            for notice in NOTICES
        ],
    )
    assert [
        [
            (finding["label"], finding["start"], finding["coverage"])
            for finding in filter_notices(findings)
        ]
        for findings in findings_by_doc
    ] == [[(notice.label, 10, 1.0)] for notice in NOTICES]


def test_matches_are_chained_across_edits_but_not_out_of_order(frame):
    words = [f"w{n}" for n in range(100)]
    edited = [*words[:30], "new", "words", *words[31:60], *words[70:95]]
    reordered = [
        word for start in range(90, -1, -10) for word in words[start : start + 10]
    ]
    with_large_gap = [*words[:40], *["filler"] * 30, *words[40:80]]
    texts = map(" ".join, [edited, reordered, with_large_gap, words + words])
    findings_by_doc = get_findings(
        frame, texts, [LicenseTemplate("own", " ".join(words))]
    )
    assert [list(map(tuple, findings)) for findings in findings_by_doc] == [
        [("own", 0, 0, 86, 0, 95, 0.84)],
        [],
        [],
        [("own", 0, 0, 100, 0, 100, 1.0), ("own", 0, 100, 200, 0, 100, 1.0)],
    ]


def test_reports_every_license_name_occurrence_including_inside_notices(frame):
    texts = [
        "MIT-license, mit\nLICENSE; submit license",
        license_texts.APACHE,
        "the MIT",
        "license general public",
    ]
    findings_by_doc = get_findings(frame, texts)
    assert [
        [(finding["label"], finding["start"]) for finding in findings]
        for findings in findings_by_doc
    ] == [
        [("mit", 0), ("mit", 2)],
        [("apache", 0), ("apache", 3)],
        [],
        [],
    ]
    assert [
        finding["start"]
        for finding in get_findings(
            frame, ["a WTFPL b wtfpl"], [LicenseTemplate("w", "wtfpl")]
        )[0]
    ] == [1, 3]


def test_edge_case_rows(frame):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(3, 200_000)} MIT License"),
        *[(None, "All rights reserved")] * 2,
    ]
    schema = f"{DOCS_SCHEMA}, findings int, n_words int"
    result = scan_licenses(frame(schema, *((*row, 0, 0) for row in edge_cases)))
    expected = [
        (None, 3, [0]),
        (None, 3, [0]),
        (1, 0, []),
        (2, 0, []),
        (3, 200_002, [200_000]),
    ]
    assert rows(result, "doc_id", "n_words", "findings.start") == expected
    assert "Exchange" not in get_physical_plan(result)
    assert scan_licenses(frame(schema)).count() == 0


def test_rejects_template_without_words(frame):
    with pytest.raises(ValueError, match="need words"):
        scan_licenses(frame(DOCS_SCHEMA), [LicenseTemplate("blank", "--")])
