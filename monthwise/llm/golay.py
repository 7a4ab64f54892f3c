"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's *nearby* codewords are those that it
and its 23 single-bit neighbours decode to: six for most words, one for the rest. Two words that differ in at most two
bits have a common neighbour, and so share a nearby codeword.

Each fingerprint is split into three segments. When two fingerprints differ in only a few bits, some segments must
match exactly or differ in at most two bits, so the fingerprints collide in a hash table keyed on those segments.
"""

from collections.abc import Iterator
from enum import IntEnum
from itertools import combinations, product

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS = 23
_CHECK_BITS = 11
_NUM_SEGMENTS = 3
# At distance 9, all three segments could differ in three bits, which no table tolerates.
MAX_DISTANCE = 8


class SegmentMode(IntEnum):
    """How a hash table matches a segment. The value is the number of differing bits tolerated in that segment."""

    EXACT = 0
    NEARBY = 2
    IGNORED = _WORD_BITS


def covering_tables(max_distance: int) -> list[tuple[SegmentMode, ...]]:
    """Return hash tables, as one mode per segment, that cover every distribution of ``max_distance`` bit errors."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    tables = set()
    for error_counts in product(range(max_distance + 1), repeat=_NUM_SEGMENTS):
        if sum(error_counts) == max_distance:
            modes = tuple(
                min(mode for mode in SegmentMode if mode >= num_errors)
                for num_errors in error_counts
            )
            # Decoding all three segments would generate up to 216 keys, so ignore the shorter last segment.
            tables.add(
                (*modes[:-1], SegmentMode.IGNORED)
                if set(modes) == {SegmentMode.NEARBY}
                else modes
            )
    return sorted(
        t
        for t in tables
        if not any(t != other and all(map(int.__le__, t, other)) for other in tables)
    )


class GolayKeyGenerator:
    """Generates hash keys such that any two fingerprints within ``max_distance`` bits share at least one key."""

    def __init__(self, max_distance: int) -> None:
        self._tables = covering_tables(max_distance)
        flips_by_weight = (
            combinations(range(_WORD_BITS), weight) for weight in range(4)
        )
        error_patterns = np.array(
            [
                sum(1 << bit for bit in bits)
                for flips in flips_by_weight
                for bits in flips
            ]
        )
        syndrome_table = np.empty(2**_CHECK_BITS, np.int64)
        syndrome_table[_syndromes(error_patterns)] = error_patterns
        neighbour_masks = np.append(0, 1 << np.arange(_WORD_BITS))
        xor_masks = (
            neighbour_masks
            ^ syndrome_table[
                np.arange(2**_CHECK_BITS)[:, None] ^ _syndromes(neighbour_masks)
            ]
        )
        # For each syndrome, the XOR masks from a word to its nearby codewords. A single mask is repeated six times.
        self._routes = np.array(
            [np.resize(np.unique(row), 6) for row in xor_masks], np.int32
        )

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``words`` and the 12-bit indices of their nearby codewords."""
        xor_masks = self._routes[_syndromes(words)]
        rows, columns = np.nonzero(np.diff(xor_masks, axis=1, prepend=-1))
        return rows, (words[rows] ^ xor_masks[rows, columns]) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of keys and their fingerprints for each table. Keys never collide across tables."""
        for table_idx, modes in enumerate(self._tables):
            values = fingerprints
            keys = np.zeros(len(fingerprints), np.int64)
            for segment, mode in enumerate(modes):
                words = (values.view(np.uint64) >> (segment * _WORD_BITS)).astype(
                    np.int64
                ) % 2**_WORD_BITS
                if mode == SegmentMode.EXACT:
                    keys = keys << min(_WORD_BITS, 64 - segment * _WORD_BITS) | words
                elif mode == SegmentMode.NEARBY:
                    rows, codeword_indices = self.nearby(words)
                    values = values[rows]
                    keys = keys[rows] << (_WORD_BITS - _CHECK_BITS) | codeword_indices
            yield keys * len(self._tables) + table_idx, values


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words
