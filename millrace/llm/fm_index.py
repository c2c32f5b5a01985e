"""An FM-index (Ferragina and Manzini, 2000) over one shard's word IDs, for batched phrase search."""

from __future__ import annotations

import numpy as np

from millrace.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_starts

PADDING = -1
SAMPLE_RATE = 16


class FmIndex:
    """A phrase search index over a sequence of positive symbols, stored only as its Burrows-Wheeler transform."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match.

        Each row of `phrases` contains symbols from the indexed sequence. Shorter rows are left-padded with `PADDING`.
        """
        phrase_indices, low, high = self._search_backward(phrases)
        offsets = lengths_to_offsets(high - low)
        rows = offsets_to_row_indices(offsets)
        return phrase_indices[rows], self._locate(
            low[rows] + np.arange(offsets[-1]) - offsets[rows]
        )

    def _search_backward(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching phrases and the suffix array range of each."""
        active = np.arange(len(phrases))
        low = np.zeros(len(active), np.int64)
        high = np.full(len(active), self._size)
        for column in phrases.T[::-1]:
            non_padding = np.flatnonzero(column[active] != PADDING)
            symbols = column[active[non_padding]]
            low[non_padding] = self._preceding.sorted_rank(symbols, low[non_padding])
            high[non_padding] = self._preceding.sorted_rank(symbols, high[non_padding])
            has_match = low < high
            active = active[has_match]
            low = low[has_match]
            high = high[has_match]
        return active, low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Convert suffix array rows to text positions by LF-mapping back to the nearest sampled suffix."""
        starts = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
        return starts


class WaveletTree:
    """A level-wise wavelet tree. Partitioning on the least significant bit first leaves the symbols sorted."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankedBits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol and position, count all smaller symbols plus the equal symbols before that position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols & (1 << level) != 0)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.at(positions))
        return positions


class RankedBits:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 != 0
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where a stable partition puts all zeros before all ones."""
        ones = self.ones_before(positions)
        return np.where(is_set, self._zeros + ones, positions - ones)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. `text` must end in a unique 0."""
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    positions = tied = np.arange(size)
    while len(tied):
        order = np.argsort(keys)
        suffixes[positions] = tied = tied[order]
        is_group_start = run_starts(keys[order])
        ranks[tied] = np.maximum.accumulate(positions * is_group_start)
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        positions = positions[unresolved]
        tied = tied[unresolved]
        keys = ranks[tied] << 32 | ranks[tied + prefix_length]
        prefix_length *= 2
    return suffixes
