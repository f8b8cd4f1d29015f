"""Read CSV or Parquet tables, and write CSV that round-trips without data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    nanvl,
    posexplode,
    raise_error,
    to_timestamp_ntz,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from txnscore.functions.columns import named
from txnscore.functions.numbers import DECIMAL_PATTERN, parse_integer, parse_whole
from txnscore.functions.timestamps import MICROSECOND_FORMAT, parse_iso_timestamp
from txnscore.runtime import materialize_columnar
from txnscore.schemas import require_columns, get_string_columns
from txnscore.sources import filesystem
from txnscore.sources.commits import resolve_published_path
from txnscore.sources.csv_records import MULTI_LINE_MARKER, read_csv_text

# Include a header, escape quotes by doubling rather than with backslashes, and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": MICROSECOND_FORMAT,
}

# A file with multiline fields is read by a single task, so cap the number of rows per output file.
_ROWS_PER_CSV_FILE = 1_000_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Read Parquet, CSV with a header, or the latest published output of another job.

    Columns in ``schema`` are required and matched by name. Without a schema, CSV column types are
    inferred from all rows. Because jobs scan their input several times, CSV is parsed once, eagerly,
    and materialized as Parquet in the shared directory. Malformed CSV raises an error;
    see :func:`txnscore.sources.csv_records.read_csv_text`.
    """
    path = resolve_published_path(spark, path)
    if filesystem.is_parquet_path(spark, path):
        table = spark.read.parquet(path)
        return (
            table
            if schema is None
            else conform_to_schema(table, schema, path, time_format)
        )
    raw_df = read_csv_text(spark, path)
    typed_df = (
        _with_inferred_types(raw_df)
        if schema is None
        else conform_to_schema(raw_df, schema, path, time_format)
    )
    return materialize_columnar(typed_df)


def read_numeric_table(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_table`, but skip type inference. All CSV fields must be numeric or missing."""
    path = resolve_published_path(spark, path)
    if filesystem.is_parquet_path(spark, path):
        return spark.read.parquet(path)
    return materialize_columnar(
        read_csv_text(spark, path, lambda text: text.cast("double"))
    )


def conform_to_schema(
    table: DataFrame,
    schema: StructType,
    source_name: str = "the input",
    time_format: str | None = None,
) -> DataFrame:
    """Validate that the columns in ``schema`` exist and convert them to their declared types.

    Timestamps are parsed as ISO 8601, or with the Spark datetime pattern ``time_format``. Unparseable strings
    fail the job. Numeric types are not cast to one another, and columns outside the schema pass through.
    """
    require_columns(table, schema.names, source_name)
    converted = {}
    for field in schema:
        actual_type = table.schema[field.name].dataType
        if isinstance(actual_type, StringType) and not isinstance(
            field.dataType, StringType
        ):
            converted[field.name] = _parse_or_fail(
                field.name, field.dataType, time_format
            )
        elif actual_type != field.dataType and not (
            _is_numeric_type(actual_type) and _is_numeric_type(field.dataType)
        ):
            converted[field.name] = named(field.name).cast(field.dataType)
    return table.withColumns(converted) if converted else table


def _is_numeric_type(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def _parse_or_fail(name: str, data_type: DataType, time_format: str | None) -> Column:
    text = named(name)
    if isinstance(data_type, TimestampNTZType):
        iso_timestamp = parse_iso_timestamp(text, seconds_optional=True)
        parsed = (
            to_timestamp_ntz(text, lit(time_format)) if time_format else iso_timestamp
        )
    else:
        parsed = (
            parse_whole(text) if isinstance(data_type, IntegralType) else text
        ).try_cast(data_type)
    error_message = concat(
        lit(f"{name} is not a readable {data_type.simpleString()}: "), text
    )
    return when(trim(text) != "", coalesce(parsed, raise_error(error_message)))


def inferred_type(text: Column) -> Column:
    """Return an aggregate expression that infers the type name of a CSV string column.

    Missing values must already be null. As in pandas, an integer column with nulls is promoted to double.
    """
    return (
        when(bool_and(isnotnull(parse_integer(text))), "bigint")
        .when(bool_and(isnull(text) | text.rlike(DECIMAL_PATTERN)), "double")
        .otherwise("string")
    )


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    cells = raw_df.select(
        posexplode(array(*map(named, raw_df.columns))).alias("position", "text")
    )
    types = dict(cells.groupBy("position").agg(inferred_type(col("text"))).collect())
    return raw_df.select(
        *(
            named(name).cast(types.get(position, "string"))
            for position, name in enumerate(raw_df.columns)
        )
    )


def write_csv(table: DataFrame, path: str, compressed: bool = False) -> None:
    """Write UTF-8 CSV files with a header. Nulls, NaNs and empty strings are all written as empty fields.

    If any field contains a line break, a marker file is added so that :func:`read_table` uses multiline parsing.
    Set ``compressed`` to gzip the output.
    """
    float_columns = [
        name for name, data_type in table.dtypes if data_type in ("double", "float")
    ]
    without_nan = table.withColumns(
        {name: nanvl(named(name), lit(None)) for name in float_columns}
    )
    observation = Observation()
    has_line_break = concat_ws("", *map(named, get_string_columns(table))).rlike(
        r"[\r\n]"
    )
    writer = without_nan.observe(
        observation, count_if(has_line_break).alias("records")
    ).write
    writer = writer.options(**_FAST_GZIP_OPTIONS) if compressed else writer
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_CSV_FILE).csv(
        path, emptyValue="", lineSep="\n"
    )
    if observation.get["records"]:
        filesystem.create_marker(table.sparkSession, f"{path}/{MULTI_LINE_MARKER}")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Only empty fields become null, so the string ``NA`` is preserved."""
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    return reader.csv(
        resolve_published_path(spark, path),
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
    )
