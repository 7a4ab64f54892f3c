"""Build the posting lists of one index segment and intersect them for phrase search.

Positions are word offsets from the start of the segment, across its documents. Lists are delta-encoded and packed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthwise.llm.texts import TokenizedTexts, slice_by_size
from monthwise.llm.varints import pack_lists, unpack_lists

_POSITION_BITS = 32
# Larger than any real position, but small enough not to collide with the postings of adjacent terms.
_SENTINEL_POSITION = 2**31
_WINDOW_BATCH_SIZE = 2**16
_CANDIDATE_BATCH_SIZE = 2**19


def build_inverted_index(terms: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the sorted distinct terms of a word sequence and each term's packed, delta-encoded positions."""
    encoded = pc.dictionary_encode(terms)
    order = pc.sort_indices(encoded.dictionary)
    codes = np.argsort(order.to_numpy())[encoded.indices.to_numpy()]
    positions = np.sort(codes << _POSITION_BITS | np.arange(len(codes))).astype(
        np.int32
    )
    bounds = np.append(0, np.cumsum(np.bincount(codes))).astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    return encoded.dictionary.take(order), pack_lists(gaps, bounds)


class Windows(NamedTuple):
    """Word n-grams to search for. Window ``i`` spans ``lengths[i]`` codes from ``firsts[i]`` in text ``texts[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, size: int) -> "Windows":
        """Build the distinct ``size``-word windows of each text. A shorter, non-empty text yields one window."""
        encoded = pc.dictionary_encode(words.terms)
        codes = encoded.indices.to_numpy()
        counts = words.counts()
        text_ids, word_offsets = _expand_counts(
            np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        )
        starts = words.bounds[text_ids] + word_offsets
        lengths = np.minimum(counts, size)[text_ids]
        window_codes = [
            codes[starts + np.minimum(offset, lengths - 1)] for offset in range(size)
        ]
        _, unique_idx = np.unique(
            np.column_stack([text_ids.astype(np.int32), *window_codes]),
            axis=0,
            return_index=True,
        )
        return cls(
            encoded.dictionary.cast(pa.string()),
            codes,
            starts[unique_idx],
            lengths[unique_idx],
            text_ids[unique_idx],
        )


class PostingLists:
    """Posting lists for a set of terms, stored as one sorted array of (term, position) keys for binary search."""

    def __init__(
        self, codes: np.ndarray, packed_lists: pa.Array, vocabulary_size: int
    ) -> None:
        order = np.argsort(codes)
        gaps, bounds = unpack_lists(packed_lists.take(order))
        codes = codes[order].astype(np.int64)
        sizes = np.diff(bounds)
        prefix_sums = np.append(0, np.cumsum(gaps))
        bases = (codes << _POSITION_BITS) - prefix_sums[bounds[:-1]]
        sentinel_key = (vocabulary_size + 1) << _POSITION_BITS
        self._keys = np.concatenate(
            [[-sentinel_key], prefix_sums[1:] + np.repeat(bases, sizes), [sentinel_key]]
        )
        self._sizes = np.zeros(vocabulary_size, np.int64)
        self._sizes[codes] = sizes
        self._firsts = 1 + np.cumsum(self._sizes) - self._sizes

    def find(
        self, windows: Windows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (window, start, stop) batches of minimal in-order matches with at most ``slop`` extra words."""
        offsets = np.arange(windows.lengths.max(initial=0))
        for batch_start in range(0, len(windows.firsts), _WINDOW_BATCH_SIZE):
            window_ids = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, len(windows.firsts))
            )
            # Pad short windows by repeating the last word at its original offset.
            padded_offsets = np.minimum(offsets, windows.lengths[window_ids, None] - 1)
            terms = windows.codes[
                windows.firsts[window_ids, None] + padded_offsets
            ].astype(np.int64)
            rarest_first = np.take_along_axis(
                padded_offsets, np.argsort(self._sizes[terms], axis=1), axis=1
            )
            for chunk in slice_by_size(
                self._sizes[terms].min(axis=1), _CANDIDATE_BATCH_SIZE
            ):
                rows, candidate_starts = self._intersect(
                    terms[chunk], rarest_first[chunk], slop
                )
                candidate_ids = window_ids[chunk][rows]
                anchors = rarest_first[chunk][rows, 0]
                starts, stops = self._tighten(
                    terms[chunk][rows],
                    windows.lengths[candidate_ids],
                    anchors,
                    candidate_starts,
                )
                is_match = (
                    (starts >= 0)
                    & (stops < _SENTINEL_POSITION)
                    & (stops - starts <= windows.lengths[candidate_ids] + slop)
                )
                yield candidate_ids[is_match], starts[is_match], stops[is_match]

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate window starts from the rarest term's postings, then filter by each more frequent term."""
        anchors = rarest_first[:, 0]
        rarest = terms[np.arange(len(terms)), anchors]
        rows, posting_idx = _expand_counts(self._sizes[rarest])
        candidate_starts = (
            self._keys[self._firsts[rarest[rows]] + posting_idx]
            - (rarest[rows] << _POSITION_BITS)
            - anchors[rows]
        )
        for offsets in rarest_first.T[1:]:
            offset = offsets[rows]
            earliest = candidate_starts + offset - slop * (offset < anchors[rows])
            present = (
                self._at_or_after(terms[rows, offset], earliest) <= earliest + slop
            )
            rows = rows[present]
            candidate_starts = candidate_starts[present]
        return rows, candidate_starts

    def _tighten(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        anchors: np.ndarray,
        candidate_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find minimal spans by scanning from the anchor to the last word, back to the first, then forward again."""

        def seek_last_word(
            positions: np.ndarray, start_offset: np.ndarray | int
        ) -> np.ndarray:
            for offset in range(1, terms.shape[1]):
                next_positions = self._at_or_after(terms[:, offset], positions + 1)
                positions = np.where(
                    (start_offset < offset) & (offset < lengths),
                    next_positions,
                    positions,
                )
            return positions

        starts = seek_last_word(candidate_starts + anchors, anchors)
        for offset in reversed(range(terms.shape[1] - 1)):
            starts = np.where(
                offset < lengths - 1, self._before(terms[:, offset], starts), starts
            )
        return starts, seek_last_word(starts, 0) + 1

    def _at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bases = terms << _POSITION_BITS
        return np.minimum(
            self._keys[np.searchsorted(self._keys, bases + positions)] - bases,
            _SENTINEL_POSITION,
        )

    def _before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bases = terms << _POSITION_BITS
        return np.maximum(
            self._keys[np.searchsorted(self._keys, bases + positions) - 1] - bases,
            -_SENTINEL_POSITION,
        )


def merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping (group, start, stop) spans within each group."""
    if len(spans) == 0:
        return spans
    groups, starts, stops = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    max_stops = np.maximum.accumulate((groups << _POSITION_BITS) + stops)
    first_idx = np.flatnonzero(
        np.append(True, ((groups << _POSITION_BITS) + starts)[1:] >= max_stops[:-1])
    )
    return np.column_stack(
        [groups[first_idx], starts[first_idx], np.maximum.reduceat(stops, first_idx)]
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs (i, 0) to (i, counts[i] - 1) for each i, as two arrays."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
