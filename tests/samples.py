"""Small test tables. All customers, payments and data errors are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from txnscore.operators.joins import BROADCAST_SETTING, SLICE_SETTING
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import TRANSACTIONS_SCHEMA

NAN, INF = math.nan, math.inf
ts = dt.datetime.fromisoformat

# Force small tables through the large-table code paths: no broadcast joins, skew handling and many partitions.
LARGE_TABLE_CONF = {
    BROADCAST_SETTING: "-1",
    SLICE_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Four customers whose features, RFM values and optimal segmentation can be computed by hand.
WORKED_EXAMPLE = [
    (
        1,
        101,
        100.0,
        ts("2023-01-15 10:30"),
        35,
        50000.0,
        "Male",
        "Bachelor",
        "Married",
        0,
    ),
    (
        1,
        102,
        200.0,
        ts("2023-01-16 12:00"),
        35,
        50000.0,
        "Male",
        "Bachelor",
        "Married",
        0,
    ),
    (
        2,
        103,
        50.0,
        ts("2023-01-17 08:00"),
        45,
        75000.0,
        "Female",
        "Master",
        "Single",
        1,
    ),
    (
        2,
        104,
        75.0,
        ts("2023-01-18 14:00"),
        45,
        75000.0,
        "Female",
        "Master",
        "Single",
        1,
    ),
    (3, 105, 150.0, ts("2023-01-19 18:45"), 28, 60000.0, "Male", "PhD", "Married", 0),
    (3, 106, 250.0, ts("2023-01-20 09:00"), 28, 60000.0, "Male", "PhD", "Married", 0),
    (
        4,
        107,
        300.0,
        ts("2023-01-21 11:00"),
        50,
        80000.0,
        "Female",
        "Bachelor",
        "Single",
        1,
    ),
]

# Key and ordering columns for each table, which are never corrupted.
_PROTECTED_COLUMNS = {
    "customer_txns": ("loaded_at",),
    "new_txns": ("row_id", "batch_id"),
    "txn_csv_lines": ("file_name", "line_no"),
    "holdout_scores": ("run_id", "model_family", "case_id"),
    "score_requests": ("request_id", "received_at"),
    "wallet_payments": (),
}
_UNIQUE_ROW_TABLES = ("new_txns", "txn_csv_lines", "feature_rows", "saved_models")


def transactions(spark, rows):
    """Create a transactions DataFrame, padding missing trailing columns with nulls."""
    padded = [(*row, *[None] * (len(TRANSACTIONS_SCHEMA) - len(row))) for row in rows]
    return create_small_dataframe(spark, padded, TRANSACTIONS_SCHEMA.toDDL())


def make_single_column_df(spark, values, data_type="double", column_name="x"):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"`{column_name}` {data_type}"
    )


def collect_by_key(df, *keys):
    """Collect a small DataFrame into a dict of rows, keyed by one column or a tuple of columns."""
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in df.collect()
    }


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Copy tables, injecting nulls, NaNs, infinities and duplicates and shuffling rows across several files.

    In tables that allow duplicates, copies of a single row make up a third of the output.
    """
    rng = random.Random(7)
    for name in sorted({*_PROTECTED_COLUMNS, *_UNIQUE_ROW_TABLES}):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        corruptible_fields = [
            field
            for field in table.schema
            if name in _PROTECTED_COLUMNS and field.name not in _PROTECTED_COLUMNS[name]
        ]
        for row in rows:
            for field in corruptible_fields:
                if rng.random() < 0.06:
                    row[field.name] = (
                        rng.choice([None, NAN, INF, -INF])
                        if field.type == pa.float64()
                        else None
                    )
        if name not in _UNIQUE_ROW_TABLES:
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table,
                target_dir / f"{name}.parquet" / f"part-{part}.parquet",
                write_statistics=False,
            )
    return str(target_dir)
