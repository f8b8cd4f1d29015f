"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP assigns each a fractional usage so that the
demand for every length is covered with the fewest bins. Its size depends only on the bin capacity, not on the
number of items.

Every length has a dual price. Prices and usages follow multiplicative weight updates: a price rises while the
length's demand is unmet, and a usage rises while the configuration's total price exceeds the cost of a bin. Column
generation adds configurations by solving a knapsack problem over the prices. The fractional solution is then
rounded, and best-fit decreasing packs the remaining items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from itertools import chain

import numpy as np

from txnscore.llm.arrays import lengths_to_offsets, offsets_to_segment_ids

# The contents of one bin as (length, count) pairs.
Configuration = tuple[tuple[int, int], ...]

# Each step multiplies a usage by exp(sharpness * profit). Clipping the profit keeps early steps from overshooting.
_SOFTMAX_SHARPNESS = 30.0
_MAX_PROFIT = 0.1
_PRICE_STEPS = 3
_USAGE_STEPS = 20
# Shares of a length's coverage: a new configuration's initial share, and the threshold for pruning it from the pool.
_ENTRY_SHARE = 0.01
_EXIT_SHARE = 1e-4


def plan_bins(demand: np.ndarray, pricing_rounds: int = 20) -> dict[Configuration, int]:
    """Return the number of bins per configuration that packs exactly ``demand[length]`` items of each length.

    The bin capacity is ``len(demand) - 1``. Tries rounding down and to nearest, and keeps the plan with fewer bins.
    """
    usage = solve_lp_relaxation(demand, pricing_rounds)
    return min(
        (_round_solution(usage, demand, round_fn) for round_fn in (round, math.floor)),
        key=lambda plan: sum(plan.values()),
    )


def solve_lp_relaxation(
    demand: np.ndarray, pricing_rounds: int
) -> dict[Configuration, float]:
    """Find a near-optimal fractional solution, starting from best-fit packing and prices proportional to length."""
    prices = np.linspace(0, 1, len(demand)) * (demand > 0)
    active_lengths = np.flatnonzero(demand)
    pool: dict[Configuration, float] = dict(best_fit_decreasing(demand, {}))
    for _ in range(pricing_rounds if pool else 0):
        for configuration in find_best_configurations(prices):
            max_usage = min(demand[length] / count for length, count in configuration)
            pool.setdefault(configuration, _ENTRY_SHARE * max_usage)
        offsets = lengths_to_offsets(np.fromiter(map(len, pool), np.int64))
        lengths, counts = np.fromiter(chain.from_iterable(pool), (np.int64, 2)).T.copy()
        config_ids, usage = offsets_to_segment_ids(offsets), np.fromiter(
            pool.values(), float
        )
        for _ in range(_USAGE_STEPS):
            for _ in range(_PRICE_STEPS):
                profit = np.bincount(config_ids, prices[lengths] * counts) - 1
                trial_usage = usage * np.exp(
                    _SOFTMAX_SHARPNESS * profit.clip(-_MAX_PROFIT, _MAX_PROFIT)
                )
                coverage = np.bincount(
                    lengths, trial_usage[config_ids] * counts, len(demand)
                )
                prices[active_lengths] *= (
                    demand[active_lengths] / coverage[active_lengths]
                ) ** (1 / _SOFTMAX_SHARPNESS)
            usage = trial_usage
        keep_mask = (
            np.maximum.reduceat(
                usage[config_ids] * counts / coverage[lengths], offsets[:-1]
            )
            > _EXIT_SHARE
        )
        pool = {
            configuration: weight
            for configuration, weight, keep in zip(pool, usage.tolist(), keep_mask)
            if keep
        }
    return pool


def find_best_configurations(prices: np.ndarray) -> list[Configuration]:
    """Solve the pricing subproblem, an unbounded knapsack over ``prices``.

    For each length with a positive price, returns the highest-value configuration containing it, provided that
    its value is at least 1, the cost of a bin.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_item = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        # A zero-priced length represents unused capacity.
        candidates = best_value[:space] + prices[space:0:-1]
        remainder = int(candidates.argmax())
        best_value[space], last_item[space] = candidates[remainder], space - remainder
    configurations = []
    for length in np.flatnonzero(
        (prices > 0) & (prices + best_value[::-1] >= 1 - 1e-9)
    ).tolist():
        contents, space = Counter([length]), capacity - length
        while space:
            contents[last_item[space]] += 1
            space -= last_item[space]
        configurations.append(
            tuple(
                sorted(
                    ((size, n) for size, n in contents.items() if prices[size]),
                    reverse=True,
                )
            )
        )
    return configurations


def best_fit_decreasing(
    demand: np.ndarray, open_bins: Mapping[Configuration, int]
) -> dict[Configuration, int]:
    """Pack each item, longest first, into the fullest bin it fits in. Identical bins are processed as a group."""
    capacity = len(demand) - 1
    bins_by_residual: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    residual_capacities: list[int] = []

    def add_bins(contents: Configuration, residual: int, num_bins: int) -> None:
        if num_bins:
            if not bins_by_residual[residual]:
                insort(residual_capacities, residual)
            bins_by_residual[residual].append((contents, num_bins))

    for contents, num_bins in {**open_bins, (): int(demand.sum())}.items():
        add_bins(
            contents,
            capacity - sum(length * count for length, count in contents),
            num_bins,
        )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining_items = int(demand[length])
        while remaining_items:
            residual = residual_capacities[bisect_left(residual_capacities, length)]
            contents, num_bins = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_capacities.remove(residual)
            items_per_bin = min(residual // length, remaining_items)
            num_filled = min(num_bins, remaining_items // items_per_bin)
            add_bins(contents, residual, num_bins - num_filled)
            add_bins(
                (*contents, (length, items_per_bin)),
                residual - items_per_bin * length,
                num_filled,
            )
            remaining_items -= items_per_bin * num_filled
    plan: Counter[Configuration] = Counter()
    for contents, num_bins in chain.from_iterable(bins_by_residual.values()):
        if contents:
            plan[contents] += num_bins
    return plan


def _round_solution(
    usage: Mapping[Configuration, float],
    demand: np.ndarray,
    round_fn: Callable[[float], int],
) -> dict[Configuration, int]:
    """Round usages to whole bins, largest first and capped by remaining demand, then pack the rest with best fit."""
    remaining, open_bins = demand.tolist(), {}
    for configuration in sorted(usage, key=usage.get, reverse=True):
        num_bins = min(
            round_fn(usage[configuration]),
            *(remaining[length] // count for length, count in configuration),
        )
        if num_bins:
            open_bins[configuration] = num_bins
            for length, count in configuration:
                remaining[length] -= num_bins * count
    return best_fit_decreasing(np.array(remaining), open_bins)
