"""Tests for the number of scans needed to fit a scorecard. All training rows are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from txnscore.models.scorecard import Scorecard
from txnscore.schemas import LABEL_COLUMN


def test_numeric_features_are_scanned_once_for_deciles_and_once_for_binning(spark):
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "sqrt(id) AS x", f"int(id % 3 = 0) AS {LABEL_COLUMN}"
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), df.schema
    )
    bin_edges = [
        band.up_to for band in Scorecard.fit(instrumented_df, ["x"], []).bands[1:-1]
    ]
    assert rows_read.value == 2 * 3000
    assert bin_edges == pytest.approx(
        np.quantile(np.sqrt(np.arange(3000)), np.arange(1, 10) / 10), abs=1e-9
    )
