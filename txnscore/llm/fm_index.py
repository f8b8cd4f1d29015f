"""An FM-index over one shard's word ids, with batched search and locate queries for phrases."""

from __future__ import annotations

import numpy as np

from txnscore.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    sort_with_indices,
)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``symbols`` must end with a unique sentinel 0.

    Each pass doubles the sorted prefix length and re-sorts only the suffixes that are still tied.
    """
    n = len(symbols)
    suffixes = np.arange(n)
    ranks = np.empty(n, np.int64)
    rows = np.arange(n)
    starts = np.arange(n)
    prefix_len = 2
    keys = symbols * (int(symbols.max()) + 1) + np.roll(symbols, -1)
    while len(rows):
        keys, order = sort_with_indices(keys)
        starts = starts[order]
        run_offsets = find_run_offsets(keys)
        run_lengths = np.diff(run_offsets)
        suffixes[rows], ranks[starts] = starts, np.repeat(
            rows[run_offsets[:-1]], run_lengths
        )
        tied = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        rows, starts = rows[tied], starts[tied]
        keys = ranks[starts] * n + ranks[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A balanced wavelet tree over a symbol sequence, stored as one bit vector per level.

    Each level stores all left children first (the wavelet matrix layout), so no pointers are needed.
    """

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(int(symbols.max()) + 1)
        symbols = symbols.astype(np.uint32)
        self._levels: list[tuple[RankedBits, int]] = []
        for level in range(int(alphabet[-1]).bit_length()):
            bits = symbols & (1 << level) != 0
            left = np.flatnonzero(~bits)
            right = np.flatnonzero(bits)
            self._levels.append((RankedBits(bits), len(left)))
            symbols = np.concatenate([symbols[left], symbols[right]])
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def symbols_and_ranks(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for level, (bits, num_zeros) in enumerate(self._levels):
            is_right_child = bits[positions]
            ones_before = bits.rank(positions)
            symbols += is_right_child * (1 << level)
            positions = np.where(
                is_right_child, num_zeros + ones_before, positions - ones_before
            )
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, (bits, num_zeros) in enumerate(self._levels):
            ones_before = bits.rank(positions)
            positions = np.where(
                symbols >> level & 1, num_zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An FM-index over positive integer symbols.

    Stores the Burrows-Wheeler transform and a suffix array sampled every ``sample_rate`` text positions.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols, 0).astype(np.int64)
        suffixes = suffix_array(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_rate == 0
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence of the query phrases.

        Phrases are concatenated in ``symbols`` and delimited by ``offsets``. Negative symbols are out of vocabulary.
        """
        lows, highs = self._search(symbols, offsets)
        return np.repeat(np.arange(len(lows)), highs - lows), self._locate(
            concat_ranges(lows, highs - lows)
        )

    def _search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each phrase's suffix array range by backward search."""
        lows = np.zeros(len(offsets) - 1, np.int64)
        highs = np.full(len(offsets) - 1, self._first_rows[-1])
        oov_cumsum = lengths_to_offsets(
            (symbols <= 0) | (symbols >= len(self._first_rows) - 1)
        )[offsets]
        highs[np.diff(oov_cumsum) > 0] = 0
        lengths = np.diff(offsets)
        for step in range(lengths.max(initial=0)):
            active_phrases = np.flatnonzero((lengths > step) & (lows < highs))
            symbol = symbols[offsets[active_phrases + 1] - 1 - step]
            for bound in (lows, highs):
                bound[active_phrases] = self._first_rows[symbol] + self._preceding.rank(
                    symbol, bound[active_phrases]
                )
        return lows, highs

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping until a sampled row is reached."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            starts[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbols_and_ranks(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
