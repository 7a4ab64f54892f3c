"""Detect license names and notices, including modified or partial ones, in a single pass without a shuffle.

Each text is streamed through a suffix automaton built from the templates' words, which gives the longest template
match ending at each word. Long matches that occur in the same order in the text and in a template are chained, and a
chain that covers enough of its template is reported as a finding.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from monthwise.llm.license_texts import TEMPLATES, LicenseTemplate
from monthwise.llm.suffix_automaton import SuffixAutomaton
from monthwise.llm.texts import TokenizedTexts, map_texts, split_words

MAX_TEMPLATE_WORDS = 250_000

_FINDING_SCHEMA = """struct<
    label: string, template: int, start: bigint, stop: bigint, template_start: int, template_stop: int, coverage: double
>"""


@dataclass
class _MatchSpan:
    """The word range ``start`` to ``stop`` of a text, in which ``covered`` words match a template range in order."""

    template: int
    start: int
    stop: int
    template_start: int
    template_stop: int
    covered: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_match: int = 6,
    max_gap: int = 20,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Scan each ``text`` for licenses and return ``doc_id``, ``n_words`` and ``findings``, sorted by start position.

    Templates shorter than ``min_match`` words are treated as license names and require an exact phrase match. Longer
    templates require matches of at least ``min_match`` words, at most ``max_gap`` words apart, that together cover
    ``min_coverage`` of the template. If several of these match the same passage, the best fit is kept, with ties
    broken by template order.

    Each finding has a ``label``, its ``template`` index, its word range in the text (``start``, ``stop``) and in the
    template, and its ``coverage``. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
    Null or empty text has no words and no findings. Every input row produces a result, regardless of its id.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)

    def scan(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        return [words.counts(), scanner.findings(words)]

    return map_texts(
        docs.select("doc_id", "text"),
        "text",
        scan,
        f"n_words bigint, findings array<{_FINDING_SCHEMA}>",
    )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        words = split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        if (
            not words.counts().all()
            or len(words.terms) > MAX_TEMPLATE_WORDS
            or min_match < 2
        ):
            raise ValueError(
                f"Templates need words, at most {MAX_TEMPLATE_WORDS} in all, and min_match at least 2"
            )
        encoded = pc.dictionary_encode(words.terms)
        tokens = encoded.indices.to_pylist()
        sequences = [
            tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        self._labels = [template.label for template in templates]
        self._sizes = words.counts().tolist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(sequences, min_match)
        self._pairs = np.unique(
            [self._pair(a, b) for seq in sequences for a, b in zip(seq, seq[1:])]
        )
        self._singles = [seq[0] for seq in sequences if len(seq) == 1]
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def findings(self, words: TokenizedTexts) -> list[list[dict]]:
        """Return the list of findings for each text."""
        name_spans = defaultdict(list)
        matches = defaultdict(list)
        for text_idx, stop, state, length in self._matching_statistics(words):
            for template in self._automaton.wholes[state]:
                size = self._sizes[template]
                if size <= length and size < self._min_match:
                    name_spans[text_idx].append(
                        _MatchSpan(template, stop - size, stop, 0, size, size)
                    )
            if length >= self._min_match:
                text_matches = matches[text_idx]
                if text_matches and text_matches[-1][:2] == (stop - 1, length - 1):
                    text_matches.pop()
                text_matches.append((stop, length, state))

        results = [[] for _ in words.counts()]
        for text_idx in name_spans.keys() | matches.keys():
            spans = name_spans[text_idx] + self._best_fits(
                self._chains(matches[text_idx])
            )
            results[text_idx] = [
                self._describe(span)
                for span in sorted(spans, key=lambda s: (s.start, s.template))
            ]
        return results

    def _matching_statistics(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, exclusive end position, state, longest match length) for each candidate word.

        A match cannot span a bigram that appears in no template. These breaks are found with NumPy for the whole
        batch, so the automaton only runs on the few segments between them.
        """
        tokens = pc.index_in(words.terms, self._vocabulary).fill_null(-1).to_numpy()
        pair_ends = 1 + np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        continues = np.zeros(len(tokens) + 1, bool)
        continues[pair_ends] = np.isin(
            self._pair(tokens[pair_ends - 1].astype(np.int64), tokens[pair_ends]),
            self._pairs,
        )
        continues[words.bounds] = False
        candidates = np.flatnonzero(
            continues[:-1] | continues[1:] | np.isin(tokens, self._singles)
        )
        text_indices = np.searchsorted(words.bounds, candidates, side="right") - 1
        columns = (
            text_indices,
            candidates + 1 - words.bounds[text_indices],
            tokens[candidates],
            continues[candidates],
        )
        match = 0, 0
        for text_idx, stop, token, is_continuation in zip(
            *(column.tolist() for column in columns)
        ):
            match = self._automaton.step(*(match if is_continuation else (0, 0)), token)
            yield text_idx, stop, *match

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[_MatchSpan]:
        """Chain maximal matches: each template occurrence extends the chain that gives the highest coverage."""
        chains, open_chains = [], []
        for stop, length, state in matches:
            open_chains = [
                chain
                for chain in open_chains
                if stop - length - chain.stop <= self._max_gap
            ]
            for template, end in self._automaton.ends[state]:
                extensions = [
                    (chain.covered + gain, chain)
                    for chain in open_chains
                    if chain.template == template
                    and end - length - chain.template_stop <= self._max_gap
                    if (
                        gain := min(
                            length, stop - chain.stop, end - chain.template_stop
                        )
                    )
                    > 0
                ]
                new_chain = length, _MatchSpan(
                    template, stop - length, stop, end - length, end, length
                )
                covered, base = max(
                    [new_chain, *extensions], key=lambda extension: extension[0]
                )
                chain = _MatchSpan(
                    template, base.start, stop, base.template_start, end, covered
                )
                chains.append(chain)
                open_chains.append(chain)
        return [
            chain
            for chain in chains
            if chain.covered >= self._min_coverage * self._sizes[chain.template]
        ]

    def _best_fits(self, chains: list[_MatchSpan]) -> list[_MatchSpan]:
        """Greedily select chains by matched minus missed template words, skipping any with 50% or more overlap."""
        occupied = np.zeros(max((chain.stop for chain in chains), default=0), bool)
        selected = []
        for chain in sorted(
            chains,
            key=lambda c: (
                self._sizes[c.template] - 2 * c.covered,
                c.template,
                c.start,
            ),
        ):
            if occupied[chain.start : chain.stop].mean() < 0.5:
                occupied[chain.start : chain.stop] = True
                selected.append(chain)
        return selected

    def _describe(self, span: _MatchSpan) -> dict:
        label = self._labels[span.template]
        size = self._sizes[span.template]
        return asdict(span) | {"label": label, "coverage": span.covered / size}

    def _pair(
        self, first: int | np.ndarray, second: int | np.ndarray
    ) -> int | np.ndarray:
        return first * len(self._vocabulary) + second
