"""Expressions for missing values, safe division and strict numeric parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    forall,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from txnscore.functions.columns import named

# Capture groups: integer part, fractional part, exponent.
DECIMAL_PATTERN = r"\A *+[+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))? *\z"
INTEGER_PATTERN = r"\A *+[+-]?\d++ *\z"


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(value) < math.inf, value)


def all_finite(vector: Column) -> Column:
    """Return whether an array of doubles contains no nulls, NaNs or infinities."""
    return coalesce(forall(vector, lambda value: F.abs(value) < math.inf), lit(False))


def is_missing(field: StructField) -> Column:
    """Return whether the field's value is null or NaN. Infinities and empty strings do not count as missing."""
    column = named(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return isnull(column) | isnan(column)
    return isnull(column)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_if_constant(dispersion: Column, value: Column) -> Column:
    """Force a dispersion aggregate to exactly 0 when all values in the group are equal.

    Merging partial aggregates can introduce a small positive floating-point error.
    """
    return when(isnotnull(dispersion) & (F.min(value) == F.max(value)), 0.0).otherwise(
        dispersion
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing an exponent and surrounding spaces. Return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint. Return null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued decimal, such as ``35``, ``35.0`` or ``3.5e1``, as a bigint.

    Return null for any other input or on overflow. The digits are inspected directly because
    casting to double would lose precision on long identifiers.
    """
    integer_part, fractional_part, exponent = (
        regexp_extract(text, DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    significant_length = length(rtrim(concat(integer_part, fractional_part), lit("0")))
    decimal_shift = coalesce(nullif(exponent, lit("")).try_cast("double"), lit(0.0))
    return (
        when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(DECIMAL_PATTERN), lit(None))
        .when(significant_length == 0, 0)
        .when(
            significant_length <= length(integer_part) + decimal_shift,
            text.try_cast("decimal(20,0)").try_cast("bigint"),
        )
    )
