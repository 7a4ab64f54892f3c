"""Tests for language identification: the text model, each metadata signal, and edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import language
from tests.llm.prose import SYLLABLES, generate_text
from tests.support import rows

PAGES_SCHEMA = "doc_id bigint, text string, url string, tag string"
# Two languages so similar in writing that only metadata signals can distinguish them.
SIMILAR_LANGUAGES = ("da", "no")


@pytest.fixture(scope="module")
def model(frame):
    labelled = [
        (n, generate_text(n, language=lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    return language.fit_language_model(
        frame("doc_id bigint, text string, lang string", *labelled)
    )


@pytest.fixture(scope="module")
def twin_model(model):
    german, english, french, unknown = model.ratios
    ratios = [
        np.logaddexp(english, lang_ratios) - np.log(2)
        for lang_ratios in (german, french)
    ]
    return language.LanguageModel(
        (*SIMILAR_LANGUAGES, "und"),
        np.array([*np.where(english > 0, english, ratios), unknown]),
    )


def identify_by_doc_id(df, model, **options):
    predictions = language.identify_languages(
        df, model, address="url", declared="tag", **options
    )
    return {row["doc_id"]: row for row in predictions.collect()}


def test_held_out_documents_are_identified(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    fitted_model = language.fit_language_model(
        docs.filter("doc_id % 2 = 0"), examples_per_language=40
    )
    held_out = docs.filter("doc_id % 2 = 1")
    predictions = language.identify_languages(
        held_out, fitted_model, address="source"
    ).join(held_out, "doc_id")
    assert (
        predictions.filter("language = lang AND accepted").count()
        >= 0.98 * held_out.count()
    )


def test_unambiguous_text_overrides_tag_and_host(frame, model):
    pages = [
        (n, generate_text(100 + n, language="fr"), "http://a.example.fr/", "fr")
        for n in range(20)
    ]
    predictions = identify_by_doc_id(
        frame(
            PAGES_SCHEMA,
            *pages,
            (99, generate_text(99, language="de"), "http://a.example.fr/", "fr"),
        ),
        model,
    )
    assert (
        predictions[99]["language"],
        predictions[99]["host_language"],
        predictions[99]["accepted"],
    ) == ("de", "fr", True)


def test_tag_tld_domain_and_host_each_resolve_ambiguous_text(
    frame, twin_model, either_join
):
    host_languages = {
        "a.one.com": "de",
        "b.one.com": "fr",
        "c.two.com": "fr",
        "d.three.com": "de",
    }
    unambiguous_pages = [
        (None, generate_text(n, language=lang), f"http://{host}", None)
        for host, lang in host_languages.items()
        for n in range(70)
    ]
    cases = [
        ("http://new.org", "no", "no"),
        ("http://new.net", "da", "da"),
        ("http://new.no", None, "no"),
        ("http://new.dk", None, "da"),
        ("http://new.two.com", None, "no"),
        ("http://new.three.com", None, "da"),
        ("http://b.one.com", None, "no"),
        ("http://a.one.com", None, "da"),
    ]
    ambiguous_pages = [
        (n, "the and of", url, tag) for n, (url, tag, _) in enumerate(cases)
    ]
    predictions = identify_by_doc_id(
        frame(PAGES_SCHEMA, *unambiguous_pages, *ambiguous_pages), twin_model
    )
    assert [predictions[n]["language"] for n in range(len(cases))] == [
        expected for *_, expected in cases
    ]


def test_own_vote_does_not_increase_document_confidence(frame, twin_model):
    prediction = identify_by_doc_id(
        frame(PAGES_SCHEMA, (1, "the and of", "http://lone.com", None)),
        twin_model,
        min_confidence=0.6,
    )[1]
    assert (prediction["language"], prediction["accepted"]) == ("da", False)
    assert prediction["confidence"] == pytest.approx(0.5, abs=0.01)


def test_edge_case_rows(frame, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ?! 34"),
        (4, "完全に別の文字で書かれた文章です"),
        (5, generate_text(5, 60_000, "fr")),
    ]
    duplicates = [(None, generate_text(6, language="de"))] * 2
    conflicting_schema = "doc_id bigint, text string, host int, votes int, language int"
    docs = frame(
        conflicting_schema, *((*row, 0, 0, 0) for row in edge_cases + duplicates)
    )
    assert rows(
        language.identify_languages(docs, model), "doc_id", "language", "accepted"
    ) == [
        *[(None, "de", True)] * 2,
        *((doc_id, "und", False) for doc_id in (1, 2, 3, 4)),
        (5, "fr", True),
    ]
    assert language.identify_languages(frame(conflicting_schema), model).count() == 0


@pytest.mark.parametrize("stretch", [1, 4, 5, 1_000])
def test_scores_are_independent_of_adjacent_rows_and_chunk_size(
    model, monkeypatch, stretch
):
    batch = ["the", "", "eau", None, "sch"]
    unbatched_scores = [
        model.log_likelihoods(pa.array([text], pa.string()))[0][0] for text in batch
    ]
    monkeypatch.setattr(language, "_STRETCH_BYTES", stretch)
    np.testing.assert_allclose(
        model.log_likelihoods(pa.array(batch))[0], unbatched_scores
    )


def test_filter_keeps_only_requested_languages(frame, model):
    docs = frame(
        "doc_id string, text string",
        *((lang, generate_text(77, language=lang)) for lang in SYLLABLES),
    )
    assert rows(
        language.filter_by_language(docs, model, only=["de", "fr"]), "doc_id"
    ) == [("de",), ("fr",)]


def test_model_without_labels_rejects_only_texts_without_letters(frame):
    docs = frame(
        "doc_id bigint, text string, lang string",
        (1, "words", None),
        (1, "42", ""),
        (2, None, "en"),
    )
    assert rows(
        language.filter_by_language(docs, language.fit_language_model(docs))
    ) == [(1, "words", None)]


def test_extracts_declared_language(frame):
    cases = {
        '<!doctype html><HTML class="x" LANG="de-AT">': "de",
        "<html xml:lang=fr>": "fr",
        "<html><meta content='es, en' http-equiv='Content-Language'>": "es",
        '<html data-lang="en" lang="english"><p lang="it">': None,
        None: None,
    }
    assert (
        dict(
            frame("html string", *zip(cases))
            .select("html", language.extract_declared_language("html"))
            .collect()
        )
        == cases
    )
