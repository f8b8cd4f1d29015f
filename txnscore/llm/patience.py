"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return ``(text_index, template_index)`` pairs of matching words, increasing in both indices.

    Anchors are the longest increasing subsequence of words that occur exactly once on each side. Gaps between
    anchors are aligned the same way, after extending matches outward from each anchor. A gap with no unique shared
    word is anchored on the first occurrence of its least frequent shared word.
    """
    pairs: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        while (
            text_gap
            and template_gap
            and template_gap.start > 0
            and text[text_gap[0]] == template[template_gap[0]]
        ):
            pairs.append((text_gap[0], template_gap[0]))
            text_gap, template_gap = text_gap[1:], template_gap[1:]
        while (
            text_gap
            and template_gap
            and template_gap.stop < len(template)
            and text[text_gap[-1]] == template[template_gap[-1]]
        ):
            pairs.append((text_gap[-1], template_gap[-1]))
            text_gap, template_gap = text_gap[:-1], template_gap[:-1]
        local_anchors = (
            _find_anchors(
                text[text_gap.start : text_gap.stop],
                template[template_gap.start : template_gap.stop],
            )
            if text_gap and template_gap
            else []
        )
        if local_anchors:
            anchors = [(text_gap[i], template_gap[j]) for i, j in local_anchors]
            pairs += anchors
            boundaries = [
                (text_gap.start - 1, template_gap.start - 1),
                *anchors,
                (text_gap.stop, template_gap.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence increasing in ``pair[1]`` by patience sorting. Input must be sorted by ``pair[0]``."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        node = pair, piles[pile_idx - 1] if pile_idx else None
        pile_tops[pile_idx : pile_idx + 1], piles[pile_idx : pile_idx + 1] = [
            pair[1]
        ], [node]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique_pos = {
        word: i
        for i, word in enumerate(template)
        if template_counts[word] == text_counts[word] == 1
    }
    if unique_pos:
        return longest_increasing_subsequence(
            [(i, unique_pos[word]) for i, word in enumerate(text) if word in unique_pos]
        )
    shared_words = [word for word in template_counts if word in text_counts]
    if not shared_words:
        return []
    rarest_word = min(
        shared_words, key=lambda word: text_counts[word] + template_counts[word]
    )
    return [(text.index(rarest_word), template.index(rarest_word))]
