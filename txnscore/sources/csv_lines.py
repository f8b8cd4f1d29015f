"""Parse raw CSV exports given as ``(file_name, line_no, line_text)`` rows, with the header at line 1.

Each file is parsed against its own header, and a malformed line or file never blocks the others.
Headers are joined without shuffling the lines, so a single large file is not a bottleneck.

Each record must be a single line, so a line break inside quotes is treated as malformed quoting.
Use :func:`txnscore.sources.tables.read_table` for files with multiline fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, TimestampNTZType

from txnscore.functions.columns import nested_literal, evaluate_once
from txnscore.functions.csv_fields import null_if_missing, split_record, unquote
from txnscore.functions.numbers import parse_decimal, parse_whole
from txnscore.functions.timestamps import parse_plain_timestamp
from txnscore.operators.joins import lookup_join
from txnscore.operators.ranking import number_blocks, with_positions
from txnscore.runtime import materialize
from txnscore.schemas import HISTORY_SCHEMA, TRANSACTIONS_SCHEMA
from txnscore.sources.tables import inferred_type

ACCEPTED_COLUMNS = ("file_name", "line_no", *TRANSACTIONS_SCHEMA.names)
REJECTED_COLUMNS = ("file_name", "line_no", "reason", "column_name", "line_text")

_PARSERS = {
    IntegralType: parse_whole,
    DoubleType: parse_decimal,
    TimestampNTZType: parse_plain_timestamp,
}


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of :func:`add_file_metadata`, regardless of how files were split.

    The input is scanned twice instead of cached: once to count the lines in each split, and once to number them.
    """
    numbered = number_blocks(
        with_positions(lines), ["file_name"], "split_start", "line_no"
    )
    return numbered.select("file_name", "line_no", "line_text")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line as a transaction and assign it an ``outcome``.

    The outcome is ``header``, ``skipped`` (null or empty), ``accepted`` or ``rejected``. Rejected
    lines report the first offending ``column_name`` and the first applicable ``reason``:

    * ``missing_column``: the file's header cannot be parsed or lacks a required column;
    * ``bad_shape``: malformed quoting, or more fields than the header;
    * ``bad_value``: a number or date that cannot be parsed.
    """
    typed = _with_typed_columns(
        with_fields(lookup_join(lines, _get_header_layouts(lines), ["file_name"]))
    )
    missing_column = when(isnull("width"), HISTORY_SCHEMA.names[0]).otherwise(
        col("absent")
    )
    is_malformed = isnull("fields") | (array_size("fields") > col("width"))
    validated = typed.select(
        *ACCEPTED_COLUMNS,
        "line_text",
        when(isnotnull(missing_column), "missing_column")
        .when(is_malformed, "bad_shape")
        .when(isnotnull("unreadable"), "bad_value")
        .alias("reason"),
        coalesce(missing_column, when(~is_malformed, col("unreadable"))).alias(
            "column_name"
        ),
    )
    outcome = (
        when(col("line_no") <= 1, "header")
        .when(isnull("line_text") | (col("line_text") == ""), "skipped")
        .when(isnull("reason"), "accepted")
        .otherwise("rejected")
    )
    return validated.withColumn("outcome", outcome)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected data lines with the rejection reason and offending column."""
    return (
        classify_lines(lines)
        .where(col("outcome") == "rejected")
        .select(*REJECTED_COLUMNS)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the inferred type, row count and missing count per file and column, using only well-formed lines."""
    headers = materialize(read_headers(lines))
    widths = headers.select("file_name", array_size("names").alias("width"))
    records = with_fields(
        lookup_join(lines.where(col("line_no") > 1), widths, ["file_name"])
    )
    cells = records.where(array_size("fields") <= col("width")).select(
        "file_name", "fields", explode(sequence(lit(1), "width")).alias("column_no")
    )
    text = null_if_missing(unquote(get("fields", col("column_no") - 1)))
    column_stats = (
        cells.select("file_name", "column_no", text.alias("text"))
        .groupBy("file_name", "column_no")
        .agg(
            inferred_type(col("text")).alias("inferred_type"),
            count("*").alias("data_rows"),
            count_if(isnull("text")).alias("missing"),
        )
    )
    columns = headers.select(
        "file_name", posexplode("names").alias("place", "column_name")
    ).select("file_name", (col("place") + 1).alias("column_no"), "column_name")
    empty_defaults = {"inferred_type": "string", "data_rows": 0, "missing": 0}
    return columns.join(column_stats, ["file_name", "column_no"], "left").fillna(
        empty_defaults
    )


def read_headers(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, names)`` for each file with a parseable header line."""
    header_lines = with_fields(lines.where(col("line_no") == 1)).where(
        isnotnull("fields")
    )
    return header_lines.select("file_name", transform("fields", unquote).alias("names"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array with quotes preserved. It is null for empty lines and malformed quoting."""
    return lines.withColumn("fields", evaluate_once(split_record(col("line_text"))))


def _get_header_layouts(lines: DataFrame) -> DataFrame:
    """Return the layout of each parseable header.

    ``width`` is the field count, ``places`` holds the indices of the transaction columns, and
    ``absent`` is the first missing required column.
    """
    names = col("names")
    column_indices = transform(
        nested_literal(TRANSACTIONS_SCHEMA.names, "array<string>"),
        lambda name: array_position(names, name) - 1,
    )
    layouts = read_headers(lines).select(
        "file_name",
        array_size(names).alias("width"),
        column_indices.cast("array<int>").alias("places"),
        get(
            array_except(nested_literal(HISTORY_SCHEMA.names, "array<string>"), names),
            0,
        ).alias("absent"),
    )
    return materialize(layouts)


def _with_typed_columns(records: DataFrame) -> DataFrame:
    """Add the typed transaction columns and ``unreadable``, the name of the first column that fails to parse."""
    selected_fields = transform("places", lambda index: get("fields", index))
    raw_df = records.withColumn(
        "texts",
        evaluate_once(transform(transform(selected_fields, unquote), null_if_missing)),
    )
    raw_cols = {
        name: get("texts", index)
        for index, name in enumerate(TRANSACTIONS_SCHEMA.names)
    }

    # Apply each parser to an array of its columns. Repeating it per column would generate too much code to JIT-compile.
    arrays, parsed_cols = [], {}
    for data_type, parse in _PARSERS.items():
        fields = [
            field
            for field in TRANSACTIONS_SCHEMA
            if isinstance(field.dataType, data_type)
        ]
        arrays.append(
            transform(array(*(raw_cols[field.name] for field in fields)), parse).alias(
                data_type.__name__
            )
        )
        for index, field in enumerate(fields):
            parsed_cols[field.name] = get(
                f"parsed.{data_type.__name__}", index
            ).try_cast(field.dataType)

    parse_errors = [
        when(isnotnull(raw_cols[name]) & isnull(parsed_cols[name]), name)
        for name in raw_cols
        if name in parsed_cols
    ]
    columns = raw_cols | parsed_cols | {"unreadable": coalesce(*parse_errors)}
    return raw_df.withColumn("parsed", evaluate_once(struct(*arrays))).withColumns(
        columns
    )
