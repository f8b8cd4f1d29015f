"""Expressions for splitting a CSV record into fields.

``from_csv`` requires a schema up front and silently repairs malformed quoting. Use these expressions
instead when the schema varies between files and malformed records must be reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Tokens that spreadsheets and DataFrame libraries write to CSV files for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a quoted, unquoted or empty field. Possessive quantifiers keep matching linear and
# avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if it is null, empty or has malformed quoting."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return (
        when(line == "", lit(None))
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_RECORD), quoted_fields)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_record` field and unescape the quotes inside them."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    """Replace any value in ``MISSING_TOKENS`` with null."""
    return when(~text.isin(*MISSING_TOKENS), text)
