"""Parse HTML into visible text blocks and the hashed subtrees that contain them. Tolerates malformed input."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from string import digits
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Block-level elements, whose start and end tags delimit text blocks.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A trailing slash after any other character is part of an unquoted attribute value.
_SELF_CLOSING_SUFFIXES = frozenset({"/", " /", '"/', "'/"})
# Elements whose content is never body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "body": {"head"}}

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?!\s*/>).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_TITLE_PATTERN = re.compile(r"<title(?:\s[^<>]*)?>([^<]*)", re.IGNORECASE)
# Truncate long character references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(r"class|hidden|id|role|style", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class Subtree:
    """A block-level element spanning ``blocks[first:stop]``. ``names`` holds the tokens of its class, id and role.

    ``digest`` hashes the subtree's tags and text. Attributes are excluded because they often vary between pages.
    """

    tag: str
    css_class: str
    names: frozenset[str]
    first: int
    parent: "Subtree | None"
    stop: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A block of visible text, its link character count (``linked``) and its innermost subtree (``holder``)."""

    text: str
    linked: int
    holder: Subtree


class ParsedPage:
    """A parsed HTML page: its ``title``, its ``blocks`` in document order and its ``subtrees`` in post-order.

    Digests are seeded with ``seed`` and fit a signed 64-bit column. Hidden elements are skipped, as are inline
    elements with a class, id or role token in ``skipped_names``.
    """

    def __init__(
        self, html: str, seed: int = 0, skipped_names: frozenset[str] = frozenset()
    ) -> None:
        html = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
        self.title = (
            " ".join(unescape(title[1]).split())
            if (title := _TITLE_PATTERN.search(html))
            else ""
        )
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self._seed = seed
        self._unread_names = skipped_names
        self._node = Subtree("", "", frozenset(), 0, None)
        self._stack: list[tuple[str, bool]] = []
        self._open = Counter()
        self._unread = self._link_size = 0
        self._pieces: list[str] = []

        tokens = _TOKEN_PATTERN.split(html)
        self._text(tokens[0])
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        while self._stack:
            self._pop()
        self._finish_subtree()

    def _text(self, text: str) -> None:
        if not self._unread:
            self._pieces.append(unescape(text))
            if self._open["a"]:
                self._link_size += len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while tag != "br" and (
                self._node.tag == "p"
                or self._node.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._node.tag)
            self._finish_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and attributes[-2:] in _SELF_CLOSING_SUFFIXES
        ):
            return
        css_class, names, hidden = (
            _describe(attributes)
            if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ("", frozenset(), False)
        )
        skipped = (
            hidden
            or tag in _SKIPPED_TAGS
            or tag not in _BLOCK_TAGS
            and not names.isdisjoint(self._unread_names)
        )
        self._stack.append((tag, skipped))
        self._open[tag] += 1
        self._unread += skipped
        if tag in _BLOCK_TAGS:
            self._node = Subtree(tag, css_class, names, len(self.blocks), self._node)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            while self._open[tag] and self._pop() != tag:
                pass
        else:
            # A misplaced inline end tag must not close its enclosing block.
            while (
                self._open[tag]
                and self._stack[-1][0] not in _BLOCK_TAGS
                and self._pop() != tag
            ):
                pass

    def _pop(self) -> str:
        tag, skipped = self._stack.pop()
        self._open[tag] -= 1
        self._unread -= skipped
        if tag in _BLOCK_TAGS:
            self._finish_subtree()
        return tag

    def _finish_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.blocks.append(TextBlock(block, self._link_size, self._node))
                self._node.parts.append(block)
            self._pieces, self._link_size = [], 0

    def _finish_subtree(self) -> None:
        self._finish_block()
        node, self._node = self._node, self._node.parent
        if node.parts:
            node.stop = len(self.blocks)
            node.digest = (
                xxh64_intdigest("\n".join([node.tag, *node.parts]).encode(), self._seed)
                >> 1
            )
            self.subtrees.append(node)
            if node.parent:
                node.parent.parts.append(f"\t{node.digest}")


def _describe(attributes: str) -> tuple[str, frozenset[str], bool]:
    """Parse an element's attributes into its class, its class/id/role tokens and a hidden flag."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _NAME_PART_PATTERN.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower()) is not None
    )
    return (
        values.get("class", ""),
        frozenset(name.lower().rstrip(digits) for name in names),
        hidden,
    )
