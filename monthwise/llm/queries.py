"""Queries that apply the corpus operators to the standard tables, read in full from ``<folder>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from monthwise.llm import chat, language
from monthwise.llm.decontamination import PositionalIndex
from monthwise.llm.extraction import extract_main_text
from monthwise.llm.license_texts import BASE_PHRASES, TEMPLATES
from monthwise.llm.licenses import scan_licenses
from monthwise.llm.mixing import Mixture, round_robin_weights
from monthwise.llm.neighbors import VoronoiJoin, quantize
from monthwise.llm.simhash import cluster_near_duplicates
from monthwise.sources.readers import Inputs, InputsOrFolder, scan_parquet_parts

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 10
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def read_table(spark: SparkSession, inputs: InputsOrFolder, table: str) -> DataFrame:
    """Read an input table with all its columns."""
    return scan_parquet_parts(spark, Inputs.of(inputs).locate(table))


def corpus_languages(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Identify the language of each document (``doc_id``) and page (``page_id``) with a model fit on the documents.

    Pages also supply their URL and declared language. Documents have no markup and use their source as the host;
    their ``lang`` label is used only for training.
    """
    docs = read_table(spark, inputs, "documents")
    pages = read_table(spark, inputs, "pages")
    tagged = pages.withColumn(
        "page_id",
        struct("page_id", language.extract_declared_language("html").alias("declared")),
    )
    page_texts = extract_main_text(tagged).selectExpr(
        "page_id.*", "text", "url AS address"
    )
    texts = docs.selectExpr("doc_id", "text", "source AS address").unionByName(
        page_texts, allowMissingColumns=True
    )
    texts = texts.withColumn("doc_id", struct("doc_id", "page_id"))
    model = language.fit_language_model(docs)
    predictions = language.identify_languages(
        texts, model, address="address", declared="declared"
    )
    return predictions.select("doc_id.*", *predictions.columns[1:])


def benchmark_contamination(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram, and hash the ids of the matched items."""
    index = PositionalIndex.build(read_table(spark, inputs, "documents"))
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return index.contamination(
        read_table(spark, inputs, "benchmark"), window=WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def nearest_embeddings(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding, by inner product after quantization."""
    vectors = read_table(spark, inputs, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return VoronoiJoin(vectors, col("vec_id") % 100 == 0, k=10).top_k()


def page_main_texts(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_table(spark, inputs, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_chars")


def near_duplicates(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    docs = read_table(spark, inputs, "documents")
    clusters = cluster_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_mentions(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Find the licenses each document names or quotes. The base columns cover only the three most common names."""

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    base_templates = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scanned = scan_licenses(read_table(spark, inputs, "documents"), TEMPLATES)
    base_findings = F.filter(
        "findings", lambda finding: finding["template"].isin(base_templates)
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        coalesce(array_max("findings.coverage"), lit(0.0)).alias("score"),
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with the word count of ``docs``, round-robin source weights 1, 2, 3 and at most three epochs."""
    return Mixture(
        docs, round_robin_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=MAX_EPOCHS
    )


def source_mix(spark: SparkSession, inputs: InputsOrFolder) -> DataFrame:
    """Return the number of words the standard mixture samples from each document."""
    return standard_mixture(read_table(spark, inputs, "documents")).plan()


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-masked text parsed back from the output.

    Each SHA-256 covers a whole conversation, so unlike formatting, this collects all its parts into one row.
    """
    formatted = col("formatted")
    newline = lit("\n")
    lines = transform(
        chat.parse_turns(formatted),
        lambda turn: concat(turn["role"], newline, turn["text"], newline),
    )
    loss_text = array_join(chat.extract_loss_texts(formatted, col("loss_spans")), "")
    part = struct(
        "part",
        lines.alias("lines"),
        loss_text.alias("loss"),
        length(formatted).alias("chars"),
    )
    conversations = (
        chat.format_chats(turns)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
    )
    return conversations.selectExpr(
        "conv_id",
        "CAST(size(flatten(parts.lines)) AS BIGINT) AS n_turns",
        "sha2(array_join(flatten(parts.lines), ''), 256) AS turns_sha256",
        "CAST(length(array_join(parts.loss, '')) AS BIGINT) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "aggregate(parts.chars, 0L, (total, chars) -> total + chars) AS formatted_chars",
    )
