"""Shared streaming utilities: file sources and exactly-once micro-batch writes.

No job sets a watermark, because late data must still be counted. A job's checkpoint and output
are coupled: keep both to resume, or use new paths for both to start over.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnscore.functions.timestamps import MICROSECOND_FORMAT
from txnscore.sources.keyed_table import KeyedTable, make_deduplicator

# State is never evicted, so use RocksDB to keep unbounded state on disk rather than on the heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# Rows are partially aggregated before the shuffle, so with few keys, more partitions only add state stores to commit.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a directory or glob of fully written ``parquet`` or ``json`` files.

    Without ``poll_interval``, the query processes the available files and stops. With an interval
    such as ``"10 seconds"``, it keeps running.
    """

    path: str
    file_format: str = "parquet"
    max_files_per_batch: int | None = None
    poll_interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return spark.readStream.options(**options)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame with the given schema. Columns are matched by name."""
        if self.file_format not in ("parquet", "json"):
            raise ValueError(
                f"rows can arrive as parquet or json, not as {self.file_format}"
            )
        reader = (
            self.reader(spark)
            .schema(schema)
            .option("timestampNTZFormat", MICROSECOND_FORMAT)
        )
        return reader.format(self.file_format).load(self.path)

    def start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def create_table_stream_source(data_dir: str, name: str) -> FileStreamSource:
    """Create a streaming source for a Parquet table. The braces form a glob that matches a file or a directory."""
    return FileStreamSource(f"{data_dir}/{{{name}.parquet}}")


def open_upsert_table(
    spark: SparkSession, table_path: str, keys: Sequence[str]
) -> KeyedTable:
    """Open a table that keeps the latest row per key."""
    return KeyedTable(spark, table_path, make_deduplicator(keys))


def clone_session(spark: SparkSession, state_conf: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply ``LARGE_STATE_CONF`` or ``SMALL_STATE_CONF``, leaving the original unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **state_conf}.items():
        if inherited_conf.get(key) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as error:
                # A builder can leave application-level configs on a running session, where they have no effect.
                if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                    raise
    return session


def start_upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    source: FileStreamSource,
    checkpoint_path: str,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated aggregates into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if load_id == table.last_load():
            # A replayed batch is already committed, but must still be executed so that Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(load_id, batch_df)

    return source.start(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint_path,
    )
