"""Tests for the corpus pipeline, using synthetic documents that each target one stage's filter."""

import pytest

import corpus_pipeline
from monthwise.sources.tables import Table
from tests.llm.prose import SYLLABLES, generate_text
from tests.support import rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key int, row int, `a.b` int"
LEAKED_TEXT = generate_text(1_000, 12)


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(n, 400, languages[n % 3]), languages[n % 3], f"s{n % 4}")
        for n in range(40)
    ]
    edge_cases = [
        (40, None, "en", "s0"),
        (41, "404 -- 500", "en", "s0"),
        (42, clean_rows[1][1], "en", "s1"),
        (43, clean_rows[4][1].upper() + " the", "en", "s2"),
        clean_rows[7],
        (
            44,
            f"{generate_text(44)}. {LEAKED_TEXT.title()}! {generate_text(45)}",
            "en",
            "s3",
        ),
        (None, generate_text(46, 30_000), None, None),
        (44, generate_text(47), "en", "s3"),
    ]
    frame(
        DOCS_SCHEMA, *((*row, None, 1, 2, 3) for row in clean_rows + edge_cases)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    frame("item_id bigint, text string", (1, LEAKED_TEXT)).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, folder, tmp_path):
    mixed_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    identified_df, deduplicated_df, decontaminated_df = (
        Table(spark, f"{tmp_path}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:3]
    )

    def check_schema_and_get_ids(docs):
        assert docs.schema == spark.read.parquet(f"{folder}/documents.parquet").schema
        return [doc_id for doc_id, in rows(docs, "doc_id")]

    assert check_schema_and_get_ids(identified_df) == [
        None,
        *sorted([*range(40), 7]),
        42,
        43,
        44,
        44,
    ]
    assert check_schema_and_get_ids(deduplicated_df) == [None, *range(40), 44, 44]
    assert check_schema_and_get_ids(decontaminated_df) == [None, *range(40), 44]
    assert rows(decontaminated_df.filter("doc_id = 44"), "text") == [
        (generate_text(47),)
    ]

    def count_words(docs):
        return sum(len(text.split()) for text, in rows(docs, "text"))

    assert count_words(mixed_df) == pytest.approx(count_words(decontaminated_df), abs=2)
    assert count_words(mixed_df.filter("source = 's2'")) > 2 * count_words(
        decontaminated_df.filter("source = 's2'")
    )


@pytest.mark.parametrize(
    "stage",
    [stage for _, stage in corpus_pipeline.STAGES],
    ids=lambda stage: stage.__name__,
)
def test_empty_input(strained, frame, folder, stage):
    assert stage(strained, frame(DOCS_SCHEMA), folder).count() == 0


def test_all_null_rows(strained, frame, folder):
    docs = frame(DOCS_SCHEMA, *[(None,) * 8] * 2)
    assert [
        stage(strained, docs, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0, 1, 2, 0]
