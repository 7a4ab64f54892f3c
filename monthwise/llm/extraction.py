"""Extract the main text of web pages by removing each site's boilerplate.

The first pass hashes every DOM subtree and counts the distinct pages per host that contain it. The second pass removes
recurring subtrees. Non-recurring content, such as reader comments or anything on a single-page host, is handled by
``layout``. Only hashes are shuffled, unless the set of template subtrees is too large to broadcast.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    map_from_entries,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from monthwise.llm.addresses import extract_host
from monthwise.llm.joins import skew_safe_join, can_broadcast
from monthwise.llm.layout import PageLayout, is_prose
from monthwise.llm.texts import map_texts, decode_texts
from monthwise.session import materialize

# Sentinel digest that no subtree has. Every page emits it, so the same aggregation also counts pages per host.
_PAGE_COUNT_SENTINEL = -1


@dataclass(frozen=True)
class BoilerplateThresholds:
    """A subtree is boilerplate if it occurs on at least ``min_pages`` pages of a host and a large enough share of them.

    The required share depends on the subtree's location. Articles can legitimately share text, so body text must
    occur on nearly every page to count as boilerplate.
    """

    min_pages: int = 3
    beside_article: float = 0.01
    box_in_article: float = 0.3
    text_in_article: float = 0.9


DEFAULT_BOILERPLATE_THRESHOLDS = BoilerplateThresholds()


def extract_main_text(
    pages: DataFrame, thresholds: BoilerplateThresholds = DEFAULT_BOILERPLATE_THRESHOLDS
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of each ``html``, and the number of ``template_chars`` removed.

    Pages with the same title and article count once, so duplicates never cause an article to be treated as
    boilerplate. Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines.

    Null or empty pages produce empty text, and malformed HTML is parsed on a best-effort basis. Pages without a URL
    are grouped under one empty host. Every input row produces an output row, regardless of its id.
    """
    site = xxhash64(extract_host(col("url"))).alias("site")
    pages = pages.select("page_id", "url", "html", site).withColumn(
        "page", xxhash64("site", "html")
    )
    subtrees = _hash_subtrees(pages)
    templates = materialize(_find_recurring_subtrees(subtrees, thresholds))

    if can_broadcast(templates):
        global_shares = dict(zip(*templates.toArrow().to_pydict().values()))
        pages = pages.withColumn("shares", lit(None).cast("map<bigint, double>"))
    else:
        global_shares = {}
        matched = skew_safe_join(
            materialize(subtrees.select("page", "digest").distinct()),
            templates,
            ["digest"],
        )
        shares = map_from_entries(collect_list(struct("digest", "share"))).alias(
            "shares"
        )
        pages = skew_safe_join(
            pages, matched.groupBy("page").agg(shares), ["page"], "left", width=100
        )

    def extract_batch(batch: pa.RecordBatch) -> Iterable[tuple]:
        page_shares = (
            dict(entries) if entries else global_shares
            for entries in batch["shares"].to_pylist()
        )
        return zip(
            *(
                _extract_article(*page, thresholds)
                for page in zip(_parse_layouts(batch), page_shares)
            )
        )

    extracted = map_texts(
        pages.drop("page"), "html", extract_batch, "text string, template_chars bigint"
    )
    return extracted.select("page_id", "url", "text", "template_chars")


def _hash_subtrees(pages: DataFrame) -> DataFrame:
    """Return the ``digest`` of each candidate boilerplate subtree, with its page's ``content`` hash."""

    def hash_batch(batch: pa.RecordBatch) -> Iterable[tuple]:
        return zip(*map(_hash_layout, _parse_layouts(batch)))

    hashed = map_texts(
        pages.select("site", "page", "html"),
        "html",
        hash_batch,
        "content bigint, digests array<bigint>",
    )
    return hashed.select("site", "page", "content", explode("digests").alias("digest"))


def _find_recurring_subtrees(
    subtrees: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Return each recurring ``digest`` and its ``share`` of host pages, adding 1 to the total to discount small hosts."""
    counts = subtrees.groupBy("site", "digest").agg(
        count_distinct("content").alias("pages")
    )
    counts = materialize(counts.filter(col("pages") >= thresholds.min_pages))
    site_totals = counts.filter(col("digest") == _PAGE_COUNT_SENTINEL).selectExpr(
        "site", "pages AS site_pages"
    )
    recurring = skew_safe_join(
        counts.filter(col("digest") != _PAGE_COUNT_SENTINEL), site_totals, ["site"]
    )
    shares = recurring.selectExpr("digest", "pages / (site_pages + 1) AS share")
    return shares.filter(col("share") >= thresholds.beside_article)


def _parse_layouts(batch: pa.RecordBatch) -> Iterator[PageLayout]:
    """Parse each page, seeding digests with the site so identical subtrees on different hosts hash differently."""
    for html, site in zip(decode_texts(batch["html"]), batch["site"].to_pylist()):
        yield PageLayout(html, site % 2**64)


def _hash_layout(layout: PageLayout) -> tuple[int, list[int]]:
    content = f"{layout.page.title}\n{layout.text(layout.article())}"
    return xxh64_intdigest(content.encode()) >> 1, [
        _PAGE_COUNT_SENTINEL,
        *{tree.digest for tree in layout.removable()},
    ]


def _extract_article(
    layout: PageLayout, shares: Mapping[int, float], thresholds: BoilerplateThresholds
) -> tuple[str, int]:
    """Return the article text after boilerplate removal, and the number of boilerplate characters removed."""
    recurring = [tree for tree in layout.removable() if tree.digest in shares]
    min_shares = {True: thresholds.text_in_article, False: thresholds.box_in_article}
    site_wide = [
        tree for tree in recurring if shares[tree.digest] >= min_shares[is_prose(tree)]
    ]
    article_blocks = layout.article(deleted=site_wide, doubted=recurring)
    removed_blocks = layout.blocks_in(recurring).difference(article_blocks)
    return layout.text(article_blocks), sum(
        len(layout.page.blocks[block].text) for block in removed_blocks
    )
