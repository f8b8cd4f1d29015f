"""Queries for CSV ingestion, validation, schema inference and lossless export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.functions.csv_fields import MISSING_TOKENS
from txnscore.plans.ingest import TransactionStore, export_csv, read_lines
from txnscore.runtime import new_scratch_path
from txnscore.schemas import TRANSACTIONS_SCHEMA
from txnscore.sources.csv_lines import infer_column_types, get_rejected_lines
from txnscore.sources.tables import read_written_csv, get_table_path
from txnscore.streaming.arrivals import create_table_stream_source
from txnscore.streaming.transactions import ingest_arrivals

_FIELD_PATTERN = '("([^"]|"")*"|[^,"][^,]*|)'
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"

RECORDS_SQL = f"""
split AS (
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                   THEN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                         FOR f IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] END AS fields
    FROM txn_csv_lines),
headers AS (SELECT file_name, fields AS names FROM split WHERE line_no = 1),
records AS (
    SELECT *, [if(f IN {MISSING_TOKENS}, NULL, f) FOR f IN fields] AS texts
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> '')
"""
_VALIDATED_LINES_SQL = rf"""
{RECORDS_SQL},
cells AS (
    SELECT file_name, line_no, line_text, name, place, coalesce(len(fields) > len(names), true) AS misshapen,
           name <> 'target' AND list_position(names, name) IS NULL AS absent,
           texts[list_position(names, name)] AS text,
           if(regexp_full_match(text, '{_DECIMAL_PATTERN}'), try_cast(text AS DOUBLE), NULL) AS number,
           text IS NOT NULL AND NOT coalesce(CASE
               WHEN name IN ('gender', 'education', 'marital_status') THEN true
               WHEN name IN ('transaction_amount', 'income') THEN isfinite(number)
               WHEN name = 'transaction_date' THEN try_cast(text AS TIMESTAMP) IS NOT NULL
                   AND regexp_full_match(text, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               WHEN name = 'target' THEN number = floor(number) AND try_cast(text AS INT) IS NOT NULL
               ELSE number = floor(number) AND try_cast(text AS BIGINT) IS NOT NULL END, false) AS unreadable
    FROM records, (SELECT unnest({TRANSACTIONS_SCHEMA.names}) AS name, unnest(range(10)) AS place)),
judged AS (
    SELECT file_name, line_no, line_text, list(text ORDER BY place) AS texts,
           CASE WHEN bool_or(absent) THEN 'missing_column' WHEN bool_or(misshapen) THEN 'bad_shape'
                WHEN bool_or(unreadable) THEN 'bad_value' END AS reason,
           coalesce(arg_min(name, place) FILTER (absent),
                    arg_min(name, place) FILTER (unreadable AND NOT misshapen)) AS column_name
    FROM cells GROUP BY file_name, line_no, line_text),
accepted AS (
    SELECT file_name, line_no, texts[1]::BIGINT AS customer_id, texts[2]::BIGINT AS transaction_id,
           texts[3]::DOUBLE AS transaction_amount, texts[4]::TIMESTAMP AS transaction_date, texts[5]::BIGINT AS age,
           texts[6]::DOUBLE AS income, texts[7] AS gender, texts[8] AS education, texts[9] AS marital_status,
           texts[10]::INT AS target
    FROM judged WHERE reason IS NULL)
"""


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files, quarantine invalid lines and return the typed transaction table."""
    store = TransactionStore(spark, new_scratch_path(spark, "transactions"))
    store.load(_load_lines(spark, data_dir))
    return store.transactions()


ACCEPTED_TRANSACTIONS_SQL = f"WITH {_VALIDATED_LINES_SQL} SELECT * FROM accepted"


def validate_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that fail validation, with the rejection reason and offending column."""
    return get_rejected_lines(_load_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
WITH {_VALIDATED_LINES_SQL} SELECT file_name, line_no, reason, column_name, line_text FROM judged WHERE reason IS NOT NULL
"""


def ingest_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files as a stream and return the per-file ledger of accepted, rejected and skipped counts."""
    scratch_dir = new_scratch_path(spark, "landed-transactions")
    source = create_table_stream_source(data_dir, "txn_csv_lines")
    ingest_arrivals(
        spark, source, f"{scratch_dir}/store", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return TransactionStore(spark, f"{scratch_dir}/store").ledger()


FILE_LEDGER_SQL = f"""
WITH {_VALIDATED_LINES_SQL}
SELECT file_name, count(accepted.line_no) AS accepted, count(reason) AS rejected,
       count(*) FILTER (line_no > 1 AND judged.line_no IS NULL) AS skipped,
       coalesce(sum(transaction_amount), 0) AS amount_total, max(transaction_date) AS latest_date
FROM txn_csv_lines LEFT JOIN judged USING (file_name, line_no) LEFT JOIN accepted USING (file_name, line_no)
GROUP BY file_name
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each raw CSV file from all of its lines."""
    return infer_column_types(_load_lines(spark, data_dir))


INFERRED_TYPES_SQL = rf"""
WITH {RECORDS_SQL},
cells AS (
    SELECT file_name, column_no, column_name, line_no, texts[column_no] AS text
    FROM (SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers)
    LEFT JOIN (SELECT * FROM records WHERE len(fields) <= len(names)) USING (file_name))
SELECT file_name, column_no, column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, ' *[+-]?\d+ *')) = count(*)
                THEN 'bigint'
            WHEN count(*) FILTER (regexp_full_match(text, '{_DECIMAL_PATTERN}')) = count(text) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS data_rows, count(line_no) - count(text) AS missing
FROM cells GROUP BY file_name, column_no, column_name
"""


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions to CSV and read them back."""
    export_dir = export_csv(
        spark,
        get_table_path(data_dir, "customer_txns"),
        new_scratch_path(spark, "export"),
    )
    return read_written_csv(spark, export_dir, TRANSACTIONS_SCHEMA)


EXPORTED_TRANSACTIONS_SQL = """
SELECT customer_id, transaction_id, if(isnan(transaction_amount), NULL, transaction_amount) AS transaction_amount,
       transaction_date, age, if(isnan(income), NULL, income) AS income, nullif(gender, '') AS gender,
       nullif(education, '') AS education, nullif(marital_status, '') AS marital_status, target
FROM customer_txns
"""


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, get_table_path(data_dir, "txn_csv_lines"))
