"""Load raw CSV exports into a typed transaction table, and export transactions as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from txnscore.operators.joins import lookup_join
from txnscore.runtime import ensure_parallelism
from txnscore.schemas import CSV_LINES_SCHEMA, HISTORY_SCHEMA, TRANSACTIONS_SCHEMA
from txnscore.sources import filesystem
from txnscore.sources.commits import (
    Commit,
    CommitLog,
    publish_output,
    resolve_published_path,
)
from txnscore.sources.csv_lines import (
    ACCEPTED_COLUMNS,
    REJECTED_COLUMNS,
    classify_lines,
    add_file_metadata,
    add_line_numbers,
)
from txnscore.sources.tables import read_table, write_csv

_LINE_DDL = (
    "file_name string, line_no bigint, reason string, column_name string, line_text string, "
    + ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in TRANSACTIONS_SCHEMA
    )
)
_FILE_DDL = (
    "file_name string, accepted bigint, rejected bigint, skipped bigint, "
    "amount_total double, latest_date timestamp_ntz"
)


class TransactionStore:
    """Store for accepted transactions, quarantined lines, and an audit ledger of loaded files.

    Each load appends to all three in a single commit, so they are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = CommitLog(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Load the numbered lines of complete files, skipping files that are already in the ledger."""
        classified = classify_lines(self._of_new_files(lines))
        col_outcomes = dict.fromkeys(ACCEPTED_COLUMNS[2:], "accepted") | dict.fromkeys(
            REJECTED_COLUMNS[2:], "rejected"
        )
        output = classified.withColumns(
            {
                name: when(col("outcome") == outcome, col(name))
                for name, outcome in col_outcomes.items()
            }
        )

        def write(commit: Commit) -> None:
            # Partition by outcome to write both the table and the quarantine from a single parse.
            output.write.partitionBy("outcome").parquet(f"{commit.path}/lines")
            written = self._spark.read.schema(f"{_LINE_DDL}, outcome string").parquet(
                f"{commit.path}/lines"
            )
            _summarize_files(written).write.parquet(f"{commit.path}/files")

        self._folder.add("load", write)

    def transactions(self) -> DataFrame:
        return self._folder.read_all(_LINE_DDL, "lines/outcome=accepted").select(
            *ACCEPTED_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        return self._folder.read_all(_LINE_DDL, "lines/outcome=rejected").select(
            *REJECTED_COLUMNS
        )

    def ledger(self) -> DataFrame:
        """Return each file's accepted, rejected and skipped line counts, total amount and latest date."""
        return self._folder.read_all(_FILE_DDL, "files")

    def _of_new_files(self, lines: DataFrame) -> DataFrame:
        if self._folder.latest() is None:
            return lines
        loaded_files = self.ledger().select("file_name", lit(True).alias("known"))
        return (
            lookup_join(lines, loaded_files, ["file_name"])
            .where(isnull("known"))
            .drop("known")
        )


def _summarize_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        *(
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in ("accepted", "rejected", "skipped")
        ),
        coalesce(F.sum("transaction_amount"), lit(0.0)).alias("amount_total"),
        F.max("transaction_date").alias("latest_date"),
    )


def read_lines(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read and number the lines of CSV files, or read already numbered lines from a Parquet table."""
    csv_path = resolve_published_path(spark, csv_path)
    if filesystem.is_parquet_path(spark, csv_path):
        return ensure_parallelism(read_table(spark, csv_path, CSV_LINES_SCHEMA))
    return add_line_numbers(add_file_metadata(spark.read.text(csv_path)))


def ingest_csv(spark: SparkSession, csv_path: str, store_path: str) -> DataFrame:
    """Load raw CSV exports into a transaction store, and return the store's ledger."""
    store = TransactionStore(spark, store_path)
    store.load(read_lines(spark, csv_path))
    return store.ledger()


def export_csv(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Export a table's transaction columns as CSV, and return the output folder."""
    df = read_table(spark, input_path, HISTORY_SCHEMA)
    transactions = df.select(
        *(name for name in TRANSACTIONS_SCHEMA.names if name in df.columns)
    )
    return publish_output(
        spark,
        output_path,
        lambda folder: write_csv(ensure_parallelism(transactions), folder),
    )
