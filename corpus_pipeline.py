"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source mixing.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents.parquet`` (doc_id, text, lang, source) and ``benchmark.parquet`` (item_id, text).
Every stage preserves all input columns, regardless of their names, and returns an empty table for empty input.
Texts are evaluated in full at any length. Rows are keyed by id and text together, so ids may be null or duplicated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from monthwise.llm import queries
from monthwise.llm.decontamination import drop_contaminated
from monthwise.llm.language import fit_language_model, filter_by_language
from monthwise.llm.simhash import drop_near_duplicates
from monthwise.session import build_session
from monthwise.sources.tables import Outputs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or are unlikely to be in any single labelled language.

    A document's label and source are optional. If no document is labelled, all that contain letters are kept.
    """
    return filter_by_language(docs, fit_language_model(docs), address="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of repeated rows, exact duplicates and near duplicates.

    Null and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        queries.read_table(spark, sf_dir, "benchmark"),
        window=queries.WINDOW_WORDS,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and ``epoch`` it is sampled in. A source's last document may be ``truncated`` to fit.

    Texts with no words are excluded, and documents without a source are grouped into a separate source.
    """
    return queries.standard_mixture(docs).documents()


STAGES = [
    ("identify_language", identify_language),
    ("deduplicate", deduplicate),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each result under the stage's name and reading it back for the next stage."""
    outputs = Outputs(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.sink_parquet(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_folder, arguments.output_folder)
