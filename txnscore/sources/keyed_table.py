"""A persistent table with one row per key, updated by merging incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from txnscore.sources.commits import Commit, CommitLog

LOAD_NUMBER_COLUMN = "load_no"

# Do not change: the storage layout of existing tables depends on this value.
_LOADS_PER_SNAPSHOT = 16


class KeyedTable:
    """Merge-on-read upserts on plain Parquet.

    Each load writes only a delta, so its cost scales with the load rather than the table. Readers
    merge the loads with ``combine``. Every sixteenth load writes a compacted snapshot instead, which
    bounds the number of row versions to merge per key.
    """

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        """``combine`` reduces stored rows, which include an extra ``load_no`` column, to one row per key."""
        self._folder = CommitLog(spark, path)
        self._combine = combine

    def last_load(self) -> str | None:
        """Return the ID of the most recently merged load, or None if there is none."""
        latest = self._folder.latest()
        return latest.label if latest else None

    def merge(
        self, load_id: str, updates: DataFrame, receipt: DataFrame | None = None
    ) -> None:
        """Upsert a load with one row per key. This is a no-op if ``load_id`` has already been merged.

        The optional ``receipt`` is a manifest of what the load covered, committed atomically with the data.
        """

        def write_load(commit: Commit) -> None:
            load_df = updates.withColumn(LOAD_NUMBER_COLUMN, lit(commit.number))
            if commit.number % _LOADS_PER_SNAPSHOT == 0:
                snapshot_df = self._combine(self._stored().unionByName(load_df))
                load_df = snapshot_df.withColumn(LOAD_NUMBER_COLUMN, lit(commit.number))
            load_df.write.parquet(f"{commit.path}/rows")
            if receipt is not None:
                receipt.write.parquet(f"{commit.path}/receipt")

        self._folder.add_once(load_id, write_load)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed load."""
        return self._combine(self._stored()).drop(LOAD_NUMBER_COLUMN)

    def receipts(self, ddl: str) -> DataFrame:
        """Read the receipts (manifests) of all committed loads."""
        return self._folder.read_all(ddl, "receipt")

    def _stored(self) -> DataFrame:
        commits = self._folder.commits(last=_LOADS_PER_SNAPSHOT)
        if not commits:
            raise FileNotFoundError(
                f"nothing has been merged into {self._folder.root} yet"
            )
        snapshot_number = (
            commits[-1].number // _LOADS_PER_SNAPSHOT * _LOADS_PER_SNAPSHOT
        )
        return self._folder.spark.read.parquet(
            *(f"{c.path}/rows" for c in commits if c.number >= snapshot_number)
        )


def make_deduplicator(
    keys: Sequence[str], order_by: Sequence[str] = (LOAD_NUMBER_COLUMN,)
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``combine`` function that keeps the row with the highest ``order_by`` values per key.

    Nulls rank lowest. By default, the row from the latest load is kept.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        top_row = max_by(struct(*df.columns), struct(*order_by))
        return df.groupBy(*keys).agg(top_row.alias("winner")).select("winner.*")

    return deduplicate
