"""Single-page layout analysis: find candidate template subtrees and locate the main article."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

from monthwise.llm.markup import ParsedPage, Subtree

# Tags, and tokens in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)

_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
# Elements that are part of their container's body text.
_PROSE_TAGS = _SUBHEADING_TAGS.union(
    "blockquote dd dl dt figcaption figure h1 hgroup li ol p pre ul".split()
)
_ROOT_TAGS = frozenset({"", "html", "body"})
# Text weight is multiplied by this factor for a headline or landmark, and divided by it if repeated on other pages.
_CLUE = 4


class PageLayout:
    """A parsed page, excluding the parts its markup identifies as boilerplate. Blocks are referenced by index."""

    def __init__(self, html: str, seed: int = 0) -> None:
        self.page = ParsedPage(html, seed, BOILERPLATE_NAMES)
        # Maps each subtree to its nearest enclosing <article> or <main> element.
        self._landmarks: dict[Subtree | None, Subtree | None] = {None: None}
        for tree in reversed(self.page.subtrees):
            self._landmarks[tree] = (
                tree
                if tree.tag in ("article", "main")
                else self._landmarks[tree.parent]
            )
        self._unwanted = {
            idx
            for idx in self.blocks_in(self._furniture())
            if not self._opens_title(idx)
        }

    def removable(self) -> list[Subtree]:
        """Return candidate template subtrees: all except subheadings, roots, and articles and their ancestors."""
        article_containers = self._holding("article")
        protected_tags = _SUBHEADING_TAGS | _ROOT_TAGS
        return [
            tree
            for tree in self.page.subtrees
            if tree not in article_containers and tree.tag not in protected_tags
        ]

    def article(
        self, deleted: Iterable[Subtree] = (), doubted: Iterable[Subtree] = ()
    ) -> list[int]:
        """Return the article's block indices, anchored on the element whose paragraphs have the most non-link text."""
        blocks = self.page.blocks
        excluded = self._unwanted | self.blocks_in(deleted)
        candidates = [idx for idx in range(len(blocks)) if idx not in excluded]
        if not candidates:
            return []
        headlines = [idx for idx in candidates if blocks[idx].holder.tag == "h1"]
        core = self._core(candidates, headlines, self.blocks_in(doubted))
        landmark = self._landmarks[core]
        if landmark and landmark.tag == "article":
            # Exclude nested <article> elements, which represent comments on the outer article.
            body = [
                idx
                for idx in candidates
                if self._landmarks[blocks[idx].holder] is landmark
            ]
        else:
            core_blocks = self.blocks_in(
                tree
                for tree in self.page.subtrees
                if _is_core_or_continuation(core, tree)
            )
            body = [
                idx
                for idx in candidates
                if idx in core_blocks and not self._is_link(idx)
            ]
        if (
            body
            and headlines
            and set(headlines).isdisjoint(body)
            and headlines[0] < body[0]
        ):
            headline = max(idx for idx in headlines if idx < body[0])
            return [
                i
                for i in candidates
                if headline <= i < body[0] and blocks[i].holder.tag in _PROSE_TAGS
            ] + body
        return body

    def text(self, block_indices: Iterable[int]) -> str:
        return "\n".join(self.page.blocks[idx].text for idx in block_indices)

    @staticmethod
    def blocks_in(subtrees: Iterable[Subtree]) -> set[int]:
        indices, max_stop = set(), 0
        for first, stop in sorted((tree.first, tree.stop) for tree in subtrees):
            indices.update(range(max(first, max_stop), stop))
            max_stop = max(max_stop, stop)
        return indices

    def _core(
        self, candidates: list[int], headlines: list[int], doubted: set[int]
    ) -> Subtree:
        weights = Counter()
        for idx in candidates:
            text, link_chars, _ = self.page.blocks[idx]
            weights[self._owner(idx)] += (len(text) - link_chars) / (
                _CLUE if idx in doubted else 1
            )
        # Look two blocks past each headline, since a byline often separates it from the body text.
        positions = (bisect_left(candidates, headline) for headline in headlines)
        near_headline = {
            self._owner(idx) for pos in positions for idx in candidates[pos : pos + 3]
        }
        return max(
            weights,
            key=lambda tree: weights[tree]
            * _CLUE ** ((tree in near_headline) + bool(self._landmarks[tree])),
        )

    def _owner(self, block_idx: int) -> Subtree:
        """Return the nearest non-prose element that contains the block."""
        tree = self.page.blocks[block_idx].holder
        while tree.tag in _PROSE_TAGS:
            tree = tree.parent
        return tree

    def _opens_title(self, block_idx: int) -> bool:
        """Return whether the block is the headline: an unlinked <h1>, anywhere on the page, that prefixes the title."""
        text, link_chars, element = self.page.blocks[block_idx]
        return (
            element.tag == "h1" and not link_chars and self.page.title.startswith(text)
        )

    def _is_link(self, block_idx: int) -> bool:
        text, link_chars, element = self.page.blocks[block_idx]
        return 2 * link_chars > len(text) and (
            element.tag == "li" or element.tag not in _PROSE_TAGS
        )

    def _furniture(self) -> Iterator[Subtree]:
        """Yield the subtrees that the markup identifies as boilerplate.

        An article's own header is kept because it contains the headline. Forms and boilerplate class names can also
        wrap entire pages, so these signals are ignored for elements that contain both an <h1> and a <p>.
        """
        wrappers = self._holding("h1") & self._holding("p")
        for tree in self.page.subtrees:
            is_header = (
                tree.tag == "header" or "header" in tree.names
            ) and not self._landmarks[tree]
            if tree.tag in BOILERPLATE_TAGS or is_header and tree.tag == "header":
                yield tree
            elif (
                is_header
                or tree.tag == "form"
                or not tree.names.isdisjoint(BOILERPLATE_NAMES)
            ):
                if tree.tag not in _ROOT_TAGS and tree not in wrappers:
                    yield tree

    def _holding(self, tag: str) -> set[Subtree]:
        """Return the subtrees that are, or contain, an element with the given tag."""
        containers = set()
        for tree in self.page.subtrees:
            if tree.tag == tag or tree in containers:
                containers.update((tree, tree.parent))
        return containers


def is_prose(tree: Subtree) -> bool:
    """Return whether a subtree is a prose element (paragraph, list, etc.) nested in a container below the page root."""
    return tree.tag in _PROSE_TAGS and tree.parent.tag not in _ROOT_TAGS


def _is_core_or_continuation(core: Subtree, tree: Subtree) -> bool:
    """Return whether a subtree is ``core`` or a similar sibling, since articles often span several containers."""
    if (tree.parent, tree.tag, tree.css_class) != (
        core.parent,
        core.tag,
        core.css_class,
    ):
        return False
    both_paragraphs = core.stop - core.first == tree.stop - tree.first == 1
    return (
        tree is core or core.css_class != "" or core.tag == "section" or both_paragraphs
    )
