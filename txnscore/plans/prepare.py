"""Data preparation job that builds a labelled training table and its preprocessor from raw transactions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.kmeans import KMeansSettings
from txnscore.operators.preprocessor import Preprocessor
from txnscore.operators.training_table import build_training_table
from txnscore.runtime import run_concurrently, materialize
from txnscore.schemas import DEFAULT_SEED, HISTORY_SCHEMA, LABEL_COLUMN
from txnscore.sources import filesystem
from txnscore.sources.commits import publish_output, resolve_published_path
from txnscore.sources.tables import read_numeric_table, read_table, write_csv

TRAINING_TABLE = "training_table"
PREPROCESSOR = "preprocessor"

# Roughly a spreadsheet's row limit. An uncompressed row is about 20 times the size of its source transaction.
MAX_PLAIN_ROWS = 1_000_000


def prepare(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    time_format: str | None = None,
) -> DataFrame:
    """Build and save a training table and its preprocessor from CSV or Parquet transactions.

    The table is written as CSV with one named column per feature, followed by the label. Both outputs are
    published atomically, so a table is never paired with another run's preprocessor. The same rows are
    returned with their keys and a single feature vector. Tables with more than a million rows are
    compressed with gzip.
    """
    transactions = read_table(spark, input_path, HISTORY_SCHEMA, time_format)
    encoded, preprocessor = build_training_table(
        transactions, KMeansSettings(seed=seed)
    )
    prepared = materialize(encoded)
    output = prepared.select(*preprocessor.as_columns(), LABEL_COLUMN)
    is_large = transactions.count() > MAX_PLAIN_ROWS

    def write(folder: str) -> None:
        write_table = partial(
            write_csv, output, f"{folder}/{TRAINING_TABLE}", compressed=is_large
        )
        run_concurrently(
            spark,
            [
                partial(preprocessor.save, spark, f"{folder}/{PREPROCESSOR}"),
                write_table,
            ],
        )

    publish_output(spark, output_path, write)
    return prepared


def read_prepared(spark: SparkSession, path: str) -> tuple[DataFrame, Preprocessor]:
    """Read both outputs of :func:`prepare`. A standalone training table is returned with an empty preprocessor."""
    folder = resolve_published_path(spark, path)
    if not filesystem.find(spark, f"{folder}/{TRAINING_TABLE}"):
        return read_numeric_table(spark, folder), Preprocessor()
    return read_numeric_table(spark, f"{folder}/{TRAINING_TABLE}"), Preprocessor.load(
        spark, f"{folder}/{PREPROCESSOR}"
    )


def read_preprocessor(spark: SparkSession, path: str) -> Preprocessor:
    """Load a preprocessor from the output of :func:`prepare`, or one that was saved separately."""
    return Preprocessor.load(spark, resolve_published_path(spark, path, PREPROCESSOR))
