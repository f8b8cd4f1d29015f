"""Convert CSV files with arbitrary schemas to typed Parquet tables, accepting or rejecting each file as a whole.

Lines from all files are validated, typed and written together, so a large file is spread over many tasks. Only
the distinct layouts (lists of column names and types) are collected to the driver, as each needs a separate write.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from txnscore.functions.columns import deduplicate_column_names, named
from txnscore.functions.csv_fields import null_if_missing, unquote
from txnscore.functions.timestamps import parse_iso_timestamp
from txnscore.operators.joins import lookup_join
from txnscore.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    create_small_dataframe,
)
from txnscore.sources.commits import publish_output, read_parquet_dirs
from txnscore.sources.csv_lines import (
    infer_column_types,
    add_file_metadata,
    add_line_numbers,
    read_headers,
    with_fields,
)

CONVERTED = "converted"

_DATE_COLUMN = "transaction_date"
# Partition column: it appears in the table folder names but is not stored in the data files.
_FILE = "txnscore_source_file"
_FILE_STATS_DDL = (
    "file string, row_count bigint, missing_cells bigint, latest_date timestamp_ntz"
)


def convert_csv(
    spark: SparkSession, csv_path: str, output_path: str, strict: bool = False
) -> DataFrame:
    """Recursively convert CSV files to Parquet, and return a report with each file's status and output ``folder``.

    Each record is one line, and line 1 is the header. ``transaction_date`` is parsed as a timestamp; other types are
    inferred from all lines. A file is rejected at its first ``bad_line``, with the ``status`` ``bad_header``,
    ``bad_shape`` (malformed quoting or too many fields) or ``bad_date``. In ``strict`` mode a rejection fails the job.
    """
    raw_lines = spark.read.text(csv_path, recursiveFileLookup=True)
    lines = add_line_numbers(add_file_metadata(raw_lines))
    records = with_fields(
        lookup_join(lines, materialize(read_headers(lines)), ["file_name"])
    )
    statuses = materialize(_validate_files(records, raw_lines))
    rejected = (
        statuses.where(col("status") != CONVERTED).orderBy("file_name").first()
        if strict
        else None
    )
    if rejected:
        raise ValueError(
            f"{rejected['file_name']} has a {rejected['status']} at line {rejected['bad_line']}"
        )

    files = materialize(
        statuses.where(col("status") == CONVERTED).join(
            _infer_file_schemas(lines), "file_name"
        )
    )
    accepted = lookup_join(
        records.where(_is_data_line()),
        files.select("file_name", "layout", "file"),
        ["file_name"],
    )
    cells = transform(transform("fields", unquote), null_if_missing).alias("cells")
    staged = new_scratch_path(spark, "cells")
    accepted.where(isnotnull("layout")).select(
        "layout", "file", cells
    ).write.partitionBy("layout").parquet(staged)

    def write(folder: str) -> None:
        layouts = files.select("layout", "columns", "has_rows").distinct().collect()
        paths = run_concurrently(
            spark,
            [
                partial(_write_tables, spark, staged, folder, layout)
                for layout in layouts
            ],
        )
        file_stats = read_parquet_dirs(
            spark, [path for path in paths if path], _FILE_STATS_DDL
        )
        partition_dir = when(col("has_rows"), concat(lit(f"{_FILE}="), "file"))
        table_metadata = (
            files.join(file_stats, "file", "left")
            .fillna(0, ["row_count", "missing_cells"])
            .select(
                "file_name",
                "row_count",
                array_size("columns").alias("column_count"),
                "missing_cells",
                "latest_date",
                concat_ws("/", lit(f"{folder}/tables"), "layout", partition_dir).alias(
                    "folder"
                ),
            )
        )
        statuses.join(table_metadata, "file_name", "left").write.parquet(
            f"{folder}/report"
        )

    return spark.read.parquet(f"{publish_output(spark, output_path, write)}/report")


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")


def _validate_files(records: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Return each file's ``status`` and ``bad_line``. Zero-byte files are detected from the input file listing."""
    date = null_if_missing(
        unquote(get("fields", (array_position("names", _DATE_COLUMN) - 1).cast("int")))
    )
    error = (
        when(isnull("names"), "bad_header")
        .when(~_is_data_line(), lit(None))
        .when(
            isnull("fields") | (array_size("fields") > array_size("names")), "bad_shape"
        )
        .when(
            isnotnull(date) & isnull(parse_iso_timestamp(date, seconds_optional=True)),
            "bad_date",
        )
    )
    first_error = F.min(when(isnotnull("fault"), struct("line_no", "fault"))).alias(
        "first"
    )
    validated = records.withColumn("fault", error).groupBy("file_name").agg(first_error)
    # Normalize URIs without a host, which inputFiles() and the file metadata format differently.
    file_uris = [(uri.replace(":///", ":/"),) for uri in raw_lines.inputFiles()]
    listing = create_small_dataframe(raw_lines.sparkSession, file_uris, "listed string")
    is_empty = isnull("file_name")
    return validated.join(
        listing, replace("file_name", lit(":///"), lit(":/")) == col("listed"), "full"
    ).select(
        coalesce("file_name", "listed").alias("file_name"),
        when(is_empty, "bad_header")
        .otherwise(coalesce("first.fault", lit(CONVERTED)))
        .alias("status"),
        when(is_empty, 1).otherwise(col("first.line_no")).alias("bad_line"),
    )


def _infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return each file's typed ``columns``, ``has_rows`` flag, and hashed ``layout`` and ``file`` folder names."""
    columns = sort_array(
        collect_list(struct("column_no", "column_name", "inferred_type"))
    ).alias("columns")
    schemas = (
        infer_column_types(lines)
        .groupBy("file_name")
        .agg(columns, (F.max("data_rows") > 0).alias("has_rows"))
    )
    layout = to_json(struct("columns", "has_rows"))
    return schemas.withColumns({"layout": md5(layout), "file": md5("file_name")})


def _write_tables(
    spark: SparkSession, staged: str, folder: str, layout: Row
) -> str | None:
    """Write the tables for all files that share a layout.

    Return the path of the per-file statistics computed from the written output, or None if there are no rows.
    """
    header = [column["column_name"] for column in layout["columns"]]
    typed_cols = [
        get("cells", idx).cast(column["inferred_type"])
        for idx, column in enumerate(layout["columns"])
    ]
    names = deduplicate_column_names(header)
    date_col = lit(None).cast("timestamp_ntz")
    if _DATE_COLUMN in header:
        idx = header.index(_DATE_COLUMN)
        typed_cols[idx], date_col = parse_iso_timestamp(
            get("cells", idx), seconds_optional=True
        ), named(names[idx])

    paths = [f"{staged}/layout={layout['layout']}"] * layout["has_rows"]
    df = (
        read_parquet_dirs(spark, paths, "file string, cells array<string>")
        .select(*typed_cols, "file")
        .toDF(*names, _FILE)
    )
    target_path = f"{folder}/tables/{layout['layout']}"
    if not layout["has_rows"]:
        df.drop(_FILE).write.parquet(target_path)
        return None
    df.write.partitionBy(_FILE).parquet(target_path)
    null_count = array_size(
        array_remove(array(*(isnull(named(name)) for name in names)), False)
    )
    file_stats = (
        spark.read.schema(df.schema)
        .parquet(target_path)
        .groupBy(col(_FILE).alias("file"))
        .agg(
            count("*").alias("row_count"),
            F.sum(null_count).alias("missing_cells"),
            F.max(date_col).alias("latest_date"),
        )
    )
    stats_path = new_scratch_path(spark, "figures")
    file_stats.write.parquet(stats_path)
    return stats_path
