"""Tests for word splitting, batch slicing and URL parsing."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from monthwise.llm import texts
from monthwise.llm.addresses import extract_domain, extract_host, extract_tld

PATTERNS = {
    texts.LETTERS_AND_DIGITS: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    texts.NON_WHITESPACE: r"[^\x20\x09-\x0D]+",
}
TEXTS = st.none() | st.text() | st.text("aZ9_ \t\n\x0b\x0c\r\x00\x1c\x85\xa0É😀-")


@pytest.mark.parametrize(
    "alphabet", PATTERNS, ids=["letters and digits", "all but white space"]
)
@settings(deadline=None, database=None)
@given(st.lists(TEXTS))
def test_split_words_matches_regex(alphabet, values):
    words = texts.split_words(pa.array(["cut off", *values], pa.string())[1:], alphabet)
    actual = [
        words.terms[start:stop].to_pylist()
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        re.findall(PATTERNS[alphabet], (value or "").encode().lower().decode())
        for value in values
    ]


def test_slices_respect_size_limit_without_splitting_items():
    slices = list(texts.slice_by_size(np.array([3, 3, 0, 9, 1, 5, 1]), 6))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


def test_extracts_host_domain_and_tld(frame):
    cases = {
        "HTTPS://me@Blog.Example.DE.:8080/a.b?c#d": (
            "blog.example.de",
            "example.de",
            "de",
        ),
        "//example.org?next=http://other.net": ("example.org", "example.org", "org"),
        "http://www.example.co.uk/": ("www.example.co.uk", "example.co.uk", "uk"),
        "http://a.net.example/": ("a.net.example", "net.example", "example"),
        "http://gov.uk": ("gov.uk", "gov.uk", "uk"),
        "http://192.0.2.7:81/": ("192.0.2.7", "192.0.2.7", ""),
        "http://[::ffff:192.0.2.7]/": ("[::ffff:192.0.2.7]", "[::ffff:192.0.2.7]", ""),
        "crawl-7": ("crawl-7", "crawl-7", ""),
        None: ("", "", ""),
    }
    host = extract_host(col("url"))
    result = (
        frame("url string", *zip(cases))
        .select("url", host, extract_domain(host), extract_tld(host))
        .collect()
    )
    assert {row[0]: row[1:] for row in result} == cases


def test_handles_invalid_utf8():
    invalid_utf8 = pa.array([b"a\xffb c", None]).view(pa.string())
    assert list(texts.decode_texts(invalid_utf8)) == ["a\ufffdb c", ""]
    assert texts.split_words(invalid_utf8).counts().tolist() == [2, 0]
