"""Strict CSV reader that returns every record intact or fails with the offending file name.

Spark's CSV reader silently repairs malformed quoting and drops extra fields, so it is used only to
read lines. Fields are split and validated separately.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    format_string,
    get,
    input_file_name,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    transform,
    when,
)

from txnscore.functions.columns import deduplicate_column_names, evaluate_once
from txnscore.functions.csv_fields import null_if_missing, split_record, unquote
from txnscore.sources import filesystem

MULTI_LINE_SETTING = "spark.txnscore.csv.multiLine"
MULTI_LINE_MARKER = "_MULTI_LINE"

# A Unicode noncharacter, used as the delimiter so that each line is read as a single field.
_NO_SEPARATOR = "\uffff"
_MAX_FIELD_CHARACTERS = 64 << 20
_RECORDS_PER_BATCH = 4096


def read_csv_text(
    spark: SparkSession,
    path: str,
    convert: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Read CSV fields as strings, map missing-value tokens to null, and apply ``convert`` to each field.

    Malformed quoting, extra fields and mismatched headers across files are errors. Short rows are padded
    with nulls, empty lines are skipped, and quotes inside unquoted fields are treated as literals.

    By default each record is one line, so large files can be split across tasks. Multiline quoted fields are allowed
    only if ``MULTI_LINE_SETTING`` is true or this library wrote the files. Each file is then parsed by a single task.
    """
    lines = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        sep=_NO_SEPARATOR,
        quote="",
        mode="FAILFAST",
    )
    try:
        header = next(csv.reader(lines.columns, strict=True))
    except (csv.Error, StopIteration) as error:
        raise ValueError(f"{path} has no readable header") from error

    multiline_enabled = spark.conf.get(MULTI_LINE_SETTING, "false").lower() == "true"
    if multiline_enabled or filesystem.find(spark, f"{path}/{MULTI_LINE_MARKER}"):
        records = _read_multiline_records(spark, path, header)
    else:
        records = _parse_single_line_records(lines.toDF("line"), len(header))
    values = transform(transform("fields", null_if_missing), convert)
    converted = records.select(evaluate_once(values).alias("values"))
    return converted.select(
        *(
            get("values", index).alias(name)
            for index, name in enumerate(deduplicate_column_names(header))
        )
    )


def _parse_single_line_records(lines: DataFrame, num_columns: int) -> DataFrame:
    records = lines.withColumn("fields", evaluate_once(split_record(col("line"))))
    quoting_hint = (
        f"broken quoting (set {MULTI_LINE_SETTING} if fields hold line breaks)"
    )
    reason = when(isnull("fields"), quoting_hint).otherwise(
        "more fields than the header"
    )
    error_message = format_string(
        "%s has a line with %s: %s", input_file_name(), reason, left("line", lit(200))
    )
    valid_fields = when(
        array_size("fields") <= num_columns, transform("fields", unquote)
    )
    return records.select(
        valid_fields.otherwise(raise_error(error_message)).alias("fields")
    )


def _read_multiline_records(
    spark: SparkSession, path: str, header: list[str]
) -> DataFrame:
    """Stream each file through a single parser, since record boundaries depend on all preceding lines."""

    def parse_file(
        file_path: str, lines: Iterator[tuple[str, str]]
    ) -> Iterator[list[str]]:
        reader = csv.reader((f"{line}\n" for _, line in lines), strict=True)
        records = filter(None, reader)
        try:
            if next(records, header) != header:
                raise ValueError(f"{file_path} has another header than the first file")
            for record in records:
                if len(record) > len(header):
                    raise ValueError(
                        f"{file_path} has more fields than the header at line {reader.line_num}"
                    )
                yield record
        except csv.Error as error:
            raise ValueError(
                f"{file_path} has broken quoting at or before line {reader.line_num}"
            ) from error

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_MAX_FIELD_CHARACTERS)
        lines = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for file_path, file_lines in groupby(lines, lambda line: line[0]):
            for records in batched(
                parse_file(file_path, file_lines), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {"fields": pa.array(records, pa.list_(pa.string()))}
                )

    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path", sort_key, "value"
    )
    sorted_lines = lines.repartition("file_path").sortWithinPartitions(
        "file_path", "place"
    )
    return sorted_lines.select("file_path", "value").mapInArrow(
        parse_partition, "fields array<string>"
    )
