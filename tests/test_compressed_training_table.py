"""Test that large training tables are written with compression. The transactions are synthetic."""

from __future__ import annotations

import csv
import gzip
from pathlib import Path

from tests.comparison import assert_same_rows
from tests.samples import WORKED_EXAMPLE, transactions
from txnscore.plans.prepare import prepare, read_prepared
from txnscore.schemas import LABEL_COLUMN
from txnscore.sources.commits import resolve_published_path


def test_large_training_table_round_trips_as_gzip_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "txnscore.plans.prepare.MAX_PLAIN_ROWS", len(WORKED_EXAMPLE) - 1
    )
    raw_path = str(tmp_path / "raw")
    output_path = str(tmp_path / "prepared")
    transactions(spark, WORKED_EXAMPLE).coalesce(1).write.parquet(raw_path)
    prepared_df = prepare(spark, raw_path, output_path)
    loaded_df, preprocessor = read_prepared(spark, output_path)
    with gzip.open(
        next(
            Path(resolve_published_path(spark, output_path)).glob(
                "training_table/*.csv.gz"
            )
        ),
        "rt",
    ) as file:
        assert next(csv.reader(file)) == [*preprocessor.feature_names, LABEL_COLUMN]
    assert_same_rows(
        loaded_df,
        [(*row["features"], float(row[LABEL_COLUMN])) for row in prepared_df.collect()],
    )
