"""Language identification that combines a document's text, declared language tag and URL.

    P(language | evidence)  ~  P(text | language) * P(declared tag | language) * P(language | host)

The text model is naive Bayes over byte trigrams. The other two factors are estimated from the corpus itself: each
document casts a soft vote (its normalized text likelihoods), and the votes are aggregated to estimate the reliability
of declared tags and the language distribution of each host, domain and top-level domain (TLD).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from monthwise.functions.columns import ColumnOrName, as_column
from monthwise.functions.matrices import iter_value_masks, to_arrow_array, to_matrix
from monthwise.llm.addresses import extract_domain, extract_host, extract_tld
from monthwise.llm.joins import skew_safe_join, drop_by_document_key, with_document_key
from monthwise.llm.texts import (
    LETTERS,
    to_normalized_bytes,
    map_text_batches,
    map_texts,
    split_text_batches,
)
from monthwise.operators.batches import map_vectors
from monthwise.session import collect_bounded, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Maps each language to the country-code TLDs of countries where it is the dominant language.
COUNTRY_SUFFIXES = {
    "ar": "eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "id": "id",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_BUCKET_BITS = 16
_STRETCH_BYTES = 2**18
# Each byte appears in three trigrams, which naive Bayes would count as three independent observations.
_OVERLAP = 3
# Fixed-point scale for votes. Integer sums do not depend on aggregation order.
_VOTE = 2**20
# Priors: the probability that a declared tag is correct, and the share of a country's pages in its dominant language.
_TAG_TRUST = 0.8
_COUNTRY_TRUST = 0.7


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random bytes, per language and trigram bucket.

    The last language is ``UNDETERMINED``. Its ratios are zero, so it scores highest when no known language fits.
    """

    languages: tuple[str, ...]
    ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a (text, language) score matrix and a mask of the texts that contain at least one letter."""
        scores = np.zeros((len(texts), len(self.languages)))
        has_letters = np.zeros(len(texts), bool)
        for buckets, text_slice, starts in _hash_trigrams(texts):
            has_letters[text_slice] |= np.maximum.reduceat(buckets, starts) > 0
            for language_idx, ratios in enumerate(self.ratios[:-1]):
                scores[text_slice, language_idx] += np.add.reduceat(
                    ratios.take(buckets), starts, dtype=np.float64
                )
        return scores / _OVERLAP, has_letters


def extract_declared_language(html: ColumnOrName) -> Column:
    """Extract the language from a page's ``<html lang>`` or content-language ``<meta>`` tag, or null if absent."""
    tags = (
        nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in _DECLARATIONS
    )
    return lower(coalesce(*tags))


def fit_language_model(
    docs: DataFrame, *, examples_per_language: int = 5_000
) -> LanguageModel:
    """Fit a trigram model on labelled documents (``doc_id``, ``text``, ``lang``).

    Languages with more than ``examples_per_language`` documents are downsampled by hash to roughly that many.
    Rows without a label or text are ignored. If no rows remain, the model contains only ``UNDETERMINED``.
    """
    labelled = docs.filter(
        col("text").isNotNull() & ~col("lang").isin("", UNDETERMINED)
    )
    sizes = (
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
        .sort_by("lang")
        .to_pydict()
    )
    languages = (*sizes["lang"], UNDETERMINED)
    language_idx = _language_index(languages, col("lang"))
    is_sampled = (
        pmod(xxhash64("doc_id", "text"), lit([*sizes["count"], 1])[language_idx])
        < examples_per_language
    )
    examples = labelled.filter(is_sampled).select(
        language_idx.alias("language"), "text"
    )

    partial_counts = map_text_batches(
        examples, _count_trigrams, "language bigint, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .filter("bucket > 0")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_BUCKET_BITS + 1))
    counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    # Witten-Bell smoothing: the uniform background is weighted by the language's number of distinct trigrams.
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    ratios = np.log(
        (counts * 2**_BUCKET_BITS + num_distinct)
        / (counts.sum(axis=1, keepdims=True) + num_distinct)
    )
    ratios[:, 0] = 0
    return LanguageModel(languages, ratios.astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    address: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
    smoothing: float = 10.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Predict the language of each row of ``docs`` (``doc_id``, ``text``), using its ``address`` and ``declared`` tag.

    Returns ``doc_id``, ``language``, its posterior ``confidence``, ``accepted``, and the text-only and URL-only
    predictions (``text_language``, ``host_language``). The prior is refined hierarchically from corpus to TLD, domain
    and host, with each level's parent prior weighted as ``smoothing`` documents.

    Text that is null, has no letters or fits no known language is labelled ``und`` and not accepted. Predictions below
    ``min_confidence`` are not accepted either. A model with no known languages accepts any text with letters. Null
    tags are ignored, and rows without a URL are grouped under a single unnamed host. Ties are broken alphabetically by
    language. Duplicate rows each vote and each produce a result. Empty input produces empty output.
    """
    languages = model.languages
    scored = materialize(
        _score_texts(docs, model, _string_or_null(address), _string_or_null(declared))
    )
    tag_likelihoods, corpus_prior = _estimate_corpus_priors(
        scored, len(languages), smoothing
    )

    def predict(
        scores: np.ndarray,
        has_letters: pa.Array,
        tag: pa.Array,
        country: pa.Array,
        *vote_sums: pa.Array,
    ) -> list:
        has_letters = has_letters.to_numpy(zero_copy_only=False)
        votes = [to_matrix(vote_sum, len(languages)) / _VOTE for vote_sum in vote_sums]
        prior = _host_prior(corpus_prior, country.to_numpy(), votes, smoothing)
        posterior = _softmax(scores + np.log(prior * tag_likelihoods[tag.to_numpy()]))
        best_idx = np.where(has_letters, posterior.argmax(axis=1), len(languages) - 1)
        confidence = np.where(has_letters, posterior.max(axis=1), 0.0)
        is_known = (best_idx < len(languages) - 1) | (len(languages) == 1)
        text_only_idx = np.where(has_letters, scores.argmax(axis=1), best_idx)
        to_labels = pa.array(languages).take
        accepted = has_letters & is_known & (confidence >= min_confidence)
        return [
            to_labels(best_idx),
            confidence,
            accepted,
            to_labels(text_only_idx),
            to_labels(prior.argmax(axis=1)),
        ]

    features = _with_url_votes(scored, len(languages)).withColumn(
        "country", _country_language(languages)
    )
    input_cols = [
        "lettered",
        "tag",
        "country",
        "suffix_votes",
        "domain_votes",
        "host_votes",
        "votes",
    ]
    output_fields = "language string, confidence double, accepted boolean, text_language string, host_language string"
    features = features.select("doc_id", "scores", *input_cols)
    return map_vectors(
        features, "scores", len(languages), predict, output_fields, using=input_cols
    ).drop(*input_cols)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, only: Sequence[str] = (), **options
) -> DataFrame:
    """Keep the documents accepted by ``identify_languages``, with all columns. ``only`` restricts the languages."""
    is_allowed = col("accepted") & col("language").isin(*only or model.languages)
    return drop_by_document_key(
        docs,
        identify_languages(with_document_key(docs), model, **options).filter(
            ~is_allowed
        ),
    )


def _hash_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield the hash bucket of the trigram centred on each byte (0 for non-letters), in chunks of bounded size.

    Each item holds the chunk's buckets, the slice of texts it overlaps, and their start offsets within the chunk.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data, bounds = to_normalized_bytes(
        pc.binary_join_element_wise(texts.fill_null(""), space, separator), LETTERS
    )
    padded = np.frombuffer(b" " + data + b" ", np.uint8)
    for start in range(0, len(data), _STRETCH_BYTES):
        codes = padded[start : start + _STRETCH_BYTES + 2].astype(np.uint32)
        hashes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
            0x9E3779B1
        ) >> (32 - _BUCKET_BITS)
        rows = slice(
            np.searchsorted(bounds, start, side="right") - 1,
            np.searchsorted(bounds, start + len(hashes)),
        )
        yield ((hashes + 1) * (codes[1:-1] != ord(" "))).astype(
            np.intp
        ), rows, np.maximum(bounds[rows] - start, 0)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(int)
    for batch in split_text_batches(batches, "text"):
        for language, mask in iter_value_masks(batch["language"]):
            for buckets, _, _ in _hash_trigrams(batch["text"].filter(mask)):
                counts_by_language[language] += np.bincount(
                    buckets, minlength=2**_BUCKET_BITS + 1
                )
    for language, counts in counts_by_language.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(nonzero), language),
                "bucket": nonzero,
                "n": counts[nonzero],
            }
        )


def _score_texts(
    docs: DataFrame, model: LanguageModel, address: Column, declared: Column
) -> DataFrame:
    """Replace each text with its scores and votes. Tags become language indices, with an extra index for null."""

    def score_batch(batch: pa.RecordBatch) -> list:
        scores, has_letters = model.log_likelihoods(batch["text"])
        votes = np.rint(_softmax(scores) * _VOTE * has_letters[:, None]).astype(
            np.int64
        )
        return [to_arrow_array(scores), to_arrow_array(votes), has_letters]

    tag = when(declared.isNull(), len(model.languages)).otherwise(
        _language_index(model.languages, declared)
    )
    input_df = docs.select(
        "doc_id", "text", extract_host(address).alias("host"), tag.alias("tag")
    )
    return map_texts(
        input_df,
        "text",
        score_batch,
        "scores array<double>, votes array<bigint>, lettered boolean",
    )


def _estimate_corpus_priors(
    scored: DataFrame, size: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(tag | language), with a final row of ones for missing tags, and the corpus language distribution."""
    votes_by_tag = (
        scored.groupBy("tag").agg(_sum_votes("votes", size).alias("votes")).toArrow()
    )
    votes = np.zeros((size + 1, size))
    votes[votes_by_tag["tag"].to_numpy()] = (
        to_matrix(votes_by_tag["votes"], size) / _VOTE
    )
    tag_counts = votes[:size] + smoothing * (
        _TAG_TRUST * np.eye(size) + (1 - _TAG_TRUST) / size
    )
    return np.vstack(
        [tag_counts / tag_counts.sum(axis=0), np.ones(size)]
    ), _normalize_weights(votes.sum(axis=0) + 1)


def _with_url_votes(scored: DataFrame, size: int) -> DataFrame:
    """Add the vote totals of each row's host, domain and TLD. All sums are partially aggregated before the shuffle."""
    hosts = materialize(
        scored.groupBy("host").agg(_sum_votes("votes", size).alias("host_votes"))
    )
    hosts = url_votes = hosts.withColumns(
        {"domain": extract_domain(col("host")), "suffix": extract_tld(col("host"))}
    )
    for level in ("domain", "suffix"):
        totals = hosts.groupBy(level).agg(
            _sum_votes("host_votes", size).alias(f"{level}_votes")
        )
        url_votes = skew_safe_join(url_votes, totals, [level], width=size)
    return skew_safe_join(scored, url_votes, ["host"], width=size)


def _host_prior(
    corpus_prior: np.ndarray,
    country: np.ndarray,
    votes: list[np.ndarray],
    smoothing: float,
) -> np.ndarray:
    """Apply hierarchical Dirichlet smoothing from TLD down to host. The last item of ``votes`` is the rows' own votes.

    Each level excludes the votes of the level below, so no vote is counted twice and no document affects its own prior.
    """
    country_prior = (1 - _COUNTRY_TRUST) * corpus_prior + _COUNTRY_TRUST * np.eye(
        len(corpus_prior)
    )[country]
    prior = np.where(
        (country < len(corpus_prior) - 1)[:, None], country_prior, corpus_prior
    )
    for parent_votes, child_votes in zip(votes, votes[1:]):
        prior = _normalize_weights(parent_votes - child_votes + smoothing * prior)
    return prior


def _country_language(languages: tuple[str, ...]) -> Column:
    cases = (
        when(col("suffix").isin(suffixes.split()), name)
        for name, suffixes in COUNTRY_SUFFIXES.items()
    )
    return _language_index(languages, coalesce(*cases))


def _language_index(languages: tuple[str, ...], name: Column) -> Column:
    """Return the index of ``name`` in ``languages``, falling back to the index of ``UNDETERMINED``."""
    position = nullif(array_position(lit(list(languages)), name), lit(0))
    return (coalesce(position, lit(len(languages))) - 1).cast("int")


def _string_or_null(column: ColumnOrName | None) -> Column:
    return (lit(None) if column is None else as_column(column)).cast("string")


def _sum_votes(votes_col: str, size: int) -> Column:
    return array(*(F.sum(col(votes_col)[language_idx]) for language_idx in range(size)))


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalize_weights(np.exp(scores - scores.max(axis=1, keepdims=True)))
