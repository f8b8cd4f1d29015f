"""Tests for the histogram bin thresholds used in tree splits, on synthetic values."""

from __future__ import annotations

import numpy as np
import pytest

from txnscore.models.tree_growth import BINS, compute_bin_thresholds


@pytest.mark.parametrize(
    "frequent", [[2000], [1500, 2000], [300, 900, 1500, 2100, 2700]]
)
def test_bin_count_stays_within_limit_with_frequent_values(frequent):
    for num_repeats in range(100, 200, 7):
        values = np.append(np.arange(3000.0), np.repeat(frequent, num_repeats))
        thresholds = compute_bin_thresholds(values)
        assert (
            len(thresholds) == BINS
            and np.searchsorted(thresholds, values).max() == BINS - 1
        )
