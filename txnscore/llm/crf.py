"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from txnscore.llm.arrays import lengths_to_offsets, offsets_to_segment_ids


@dataclass(frozen=True)
class Posterior:
    """Per-position label marginals, expected transition counts, and the log normalizer summed over sequences."""

    labels: np.ndarray
    transitions: np.ndarray
    log_normalizer: float


def forward_backward(
    scores: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> Posterior:
    """Run exact inference on concatenated sequences of ``symbols``, delimited by ``offsets``.

    A labelling's weight is the exponential of its total score: ``scores[symbol, label]`` summed over positions, plus
    ``transitions[label, next_label]`` summed over adjacent pairs. Sequences are sorted by decreasing length and
    packed in time-major order, so those still active at a time step form a contiguous slice.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_segment_ids(offsets)
    length_ranks = np.argsort(np.argsort(-lengths))
    step_offsets = lengths_to_offsets(np.cumsum(np.bincount(lengths)[:0:-1])[::-1])
    packed_indices = (
        step_offsets[np.arange(len(symbols)) - offsets[sequence_ids]]
        + length_ranks[sequence_ids]
    )
    packed_symbols = np.empty_like(symbols)
    packed_symbols[packed_indices] = symbols

    max_scores = scores.max(axis=1)
    emissions = np.exp(scores - max_scores[:, None]).take(packed_symbols, axis=0)
    trans_weights = np.exp(transitions).astype(scores.dtype)
    ones = np.ones((scores.shape[1], 1), scores.dtype)
    step_offsets_view = memoryview(step_offsets)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current packed slices for the sequences active at ``step``."""
        prev_start, start, stop = step_offsets_view[step - 1 : step + 2]
        return slice(prev_start, prev_start + stop - start), slice(start, stop)

    scales = emissions @ ones
    forward = emissions / scales
    for prev, curr in map(get_step_slices, range(1, len(step_offsets_view) - 1)):
        weights = forward[prev].dot(trans_weights)
        weights *= emissions[curr]
        scales[curr] = total = weights.dot(ones)
        np.divide(weights, total, out=forward[curr])

    emissions /= scales
    backward = np.ones_like(forward)
    pairwise_sums = np.zeros(trans_weights.shape)
    for prev, curr in map(get_step_slices, range(len(step_offsets_view) - 2, 0, -1)):
        message = emissions[curr] * backward[curr]
        backward[prev] = message.dot(trans_weights.T)
        pairwise_sums += forward[prev].T.dot(message)
    forward *= backward
    return Posterior(
        forward.take(packed_indices, axis=0),
        pairwise_sums * trans_weights,
        np.log(scales).sum() + max_scores[symbols].sum(),
    )
