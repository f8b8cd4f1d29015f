"""Re-Pair compression for a shard of token IDs, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnscore.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    sort_with_indices,
)

SAMPLE_INTERVAL = 256

# Storing a rule costs as much as four symbols, so replacing a less frequent pair saves no space.
_MIN_PAIR_COUNT = 5
_DELETED = -1
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol ``sequence`` and the rules that expand it to the original token IDs.

    A symbol ``s < len(alphabet)`` is a terminal for token ID ``alphabet[s]``. Symbol ``len(alphabet) + r`` is a
    nonterminal with children ``lefts[r]`` and ``rights[r]`` that expands to ``lengths[r]`` tokens. ``marks`` holds
    the uncompressed offset of every ``SAMPLE_INTERVAL``-th symbol in the sequence.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Grammar:
        """Repeatedly replace frequent adjacent pairs with new symbols until no new rule saves space.

        Each pass replaces every occurrence that does not overlap a more frequent pair. An infrequent pair can
        never become part of a frequent one, so its positions are pruned, making later passes cheaper.
        """
        index_dtype = np.int32 if len(token_ids) < 1 << 30 else np.int64
        is_present = np.bincount(token_ids) > 0
        alphabet = np.flatnonzero(is_present)
        symbols = (np.cumsum(is_present, dtype=index_dtype) - 1).take(token_ids)
        lefts = rights = np.empty(0, np.int64)
        sizes = np.ones(len(alphabet), np.int64)
        left_pos = np.arange(max(len(token_ids) - 1, 0), dtype=index_dtype)
        right_pos = left_pos + 1
        while True:
            pairs, ranks = _frequent_pairs(
                symbols.take(left_pos) * np.int64(len(sizes)) + symbols.take(right_pos)
            )
            active = np.flatnonzero(ranks >= 0)
            left_pos = left_pos[active]
            right_pos = right_pos[active]
            ranks = ranks[active]
            overlaps_next = right_pos[:-1] == left_pos[1:]
            selected = _select_non_overlapping(ranks, overlaps_next)
            saves_space = (
                np.bincount(ranks[selected], minlength=len(pairs)) >= _MIN_PAIR_COUNT
            )
            if not saves_space.any():
                break
            selected = selected[saves_space[ranks[selected]]]
            symbols[left_pos[selected]] = (len(sizes) + np.cumsum(saves_space) - 1)[
                ranks[selected]
            ]
            symbols[right_pos[selected]] = _DELETED
            left, right = np.divmod(pairs[saves_space], len(sizes))
            lefts = np.append(lefts, left)
            rights = np.append(rights, right)
            sizes = np.append(sizes, sizes[left] + sizes[right])

            with_successor = selected[np.append(overlaps_next, False)[selected]]
            left_pos[with_successor + 1] = left_pos[with_successor]
            ranks[selected] = -1
            active = np.flatnonzero(ranks >= 0)
            left_pos = left_pos[active]
            right_pos = right_pos[active]
        sequence = symbols[np.flatnonzero(symbols != _DELETED)]
        sampled_offsets = lengths_to_offsets(sizes.take(sequence))[:-1:SAMPLE_INTERVAL]
        return cls(
            alphabet, lefts, rights, sizes[len(alphabet) :], sequence, sampled_offsets
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in ``[start, stop)``, expanding only the rules that overlap that range."""
        if start >= stop:
            return self.alphabet[:0]
        n_terminals = len(self.alphabet)
        n_tokens = stop - start
        sizes = np.append(np.ones(n_terminals, np.int64), self.lengths.astype(np.int64))
        first_block, last_block = (
            np.searchsorted(self.marks, [start, stop - 1], "right") - 1
        )
        symbols = self.sequence[
            first_block * SAMPLE_INTERVAL : (last_block + 1) * SAMPLE_INTERVAL
        ].astype(np.int64)
        offsets = lengths_to_offsets(sizes[symbols])[:-1] + (
            int(self.marks[first_block]) - start
        )
        # Two padding slots absorb out-of-range writes. Each nonterminal is later overwritten by its left child.
        decoded = np.empty(n_tokens + 2, np.int64)
        while len(symbols):
            decoded[offsets.clip(-1, n_tokens)] = symbols
            to_expand = np.flatnonzero(
                (symbols >= n_terminals)
                & (offsets < n_tokens)
                & (offsets + sizes[symbols] > 0)
            )
            rules = symbols[to_expand] - n_terminals
            offsets = offsets[to_expand]
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.int64
            )
            offsets = np.concatenate([offsets, offsets + sizes[symbols[: len(rules)]]])
        return self.alphabet[decoded[:n_tokens]]


def _frequent_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pair keys in ascending order of count, and each input key's rank (-1 if infrequent)."""
    table, slots = _build_hash_table(keys)
    counts = np.bincount(slots)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    # Break ties by hash: with a sequential order, a repeated passage would shrink by only one pair per pass.
    frequent = frequent[
        np.lexsort((table[frequent] * _HASH_MULTIPLIER, counts[frequent]))
    ]
    rank_by_slot = np.full(len(counts), -1, np.int32)
    rank_by_slot[frequent] = np.arange(len(frequent))
    return table[frequent], rank_by_slot[slots]


def _build_hash_table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash table with one slot per distinct key, and the slot of each input key.

    Only keys displaced by a collision are sorted. They are assigned overflow slots at the end of the table.
    """
    bits = max(len(keys).bit_length() - 1, 1)
    slots = keys * _HASH_MULTIPLIER
    slots >>= 64 - bits
    slots &= (1 << bits) - 1
    table = np.zeros(1 << bits, np.int64)
    table[slots] = keys
    collisions = np.flatnonzero(table[slots] != keys)
    overflow_keys, order = sort_with_indices(keys[collisions])
    run_offsets = find_run_offsets(overflow_keys)
    slots[collisions[order]] = len(table) + offsets_to_segment_ids(run_offsets)
    return np.append(table, overflow_keys[run_offsets[:-1]]), slots


def _select_non_overlapping(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return the indices of pairs that outrank those they overlap, taking alternate pairs in a run of one symbol."""
    is_selected = np.ones(len(ranks), bool)
    is_selected[1:] &= ~overlaps_next | (ranks[1:] >= ranks[:-1])
    is_selected[:-1] &= ~overlaps_next | (ranks[:-1] >= ranks[1:])
    repeats = np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1])) + 1
    run_offsets = find_run_offsets(repeats - np.arange(len(repeats)))
    index_in_run = np.arange(len(repeats)) - np.repeat(
        run_offsets[:-1], np.diff(run_offsets)
    )
    is_selected[repeats[index_in_run % 2 == 0]] = False
    return np.flatnonzero(is_selected)
