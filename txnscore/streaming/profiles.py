"""Incremental column profiling for streaming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnscore.profiling.distributions import running_summary
from txnscore.runtime import create_small_dataframe
from txnscore.schemas import get_numeric_columns
from txnscore.streaming.arrivals import (
    SMALL_STATE_CONF,
    FileStreamSource,
    open_upsert_table,
    start_upsert_stream,
    clone_session,
)

_COUNT_COLUMNS = ["row_count", "missing", "value_count", "negatives"]


def track_profile(
    spark: SparkSession,
    source: FileStreamSource,
    schema: str,
    table_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Maintain running counts and moments for each numeric column in ``schema`` (a DDL string)."""
    stream_df = source.read(
        clone_session(spark, SMALL_STATE_CONF), StructType.fromDDL(schema)
    )
    summary = running_summary(stream_df)
    table = open_upsert_table(spark, table_path, ["column_name"])
    # Seed the table so that every numeric column is listed before any data arrives.
    initial_stats = [
        0 if name in _COUNT_COLUMNS else None for name in summary.columns[1:]
    ]
    table.merge(
        "start",
        create_small_dataframe(
            spark,
            [(name, *initial_stats) for name in get_numeric_columns(stream_df)],
            summary.schema.toDDL(),
        ),
    )
    return start_upsert_stream(summary, table, source, checkpoint_path)


def read_tracked_profile(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the profile table maintained by :func:`track_profile`."""
    return open_upsert_table(spark, table_path, ["column_name"]).read()
