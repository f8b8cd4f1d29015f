"""Scoring requests: JSON objects whose ``features`` field is a preprocessed vector.

All transformations are row-wise, so they work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from txnscore.functions.columns import evaluate_once
from txnscore.functions.numbers import parse_decimal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# A JSON number that is too short to overflow a double.
_NUMBER_PATTERN = r" ?+-?+(?:0|[1-9]\d{0,99}+)(?:\.\d++)?+(?:[eE][+-]?+\d\d?+)?+"
_NUMERIC_BODY_PATTERN = (
    rf'\A\{{"features": ?\[{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\]\}}\z'
)


def request_body(features: Column) -> Column:
    """Serialize a feature vector as a JSON request body. The doubles round-trip exactly."""
    return to_json(struct(features.alias("features")))


def decode(requests: DataFrame, feature_count: int) -> DataFrame:
    """Parse ``request_body`` and add ``status``, ``feature_count`` and, if the status is ``ok``, ``features``.

    An invalid request gets the first status that applies:

    * ``bad_body``: not a strict JSON object with an array named ``features``;
    * ``bad_element``: an element is not a finite number, given as a JSON number or a decimal string;
    * ``bad_length``: the array length differs from ``feature_count``.
    """
    body = col("request_body")
    values = coalesce(
        _parse_numeric_body(body),
        transform(_parse_feature_elements(body), parse_decimal),
    )
    parsed_df = requests.withColumn("_numbers", evaluate_once(values))
    length = array_size("_numbers")
    status = (
        when(isnull("_numbers"), "bad_body")
        .when(exists("_numbers", isnull), "bad_element")
        .when(length != feature_count, "bad_length")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumns({"status": status, "feature_count": length})
    features = when(col("status") == "ok", col("_numbers"))
    return validated_df.withColumn("features", features).drop("_numbers")


def _parse_numeric_body(body: Column) -> Column:
    """Parse a body containing only unquoted numbers, or return null.

    This fast path avoids the JSON parser and covers nearly all requests.
    """
    array_contents = substring_index(substring_index(body, "[", -1), "]", 1)
    return when(
        body.rlike(_NUMERIC_BODY_PATTERN),
        split(array_contents, ",").cast("array<double>"),
    )


def _parse_feature_elements(body: Column) -> Column:
    """Return the elements of the ``features`` array as strings, or null if the body is not a valid request.

    Parsing the field as an array is fast, but fails if an earlier duplicate key has a non-array value.
    Only the bodies that fail are parsed again, as a variant.
    """
    return coalesce(
        _parse_features_field(body, "array<string>"),
        _parse_features_field(body, "variant").try_cast("array<string>"),
    )


def _parse_features_field(body: Column, data_type: str) -> Column:
    """Return the ``features`` field if the body is exactly one strict JSON object, otherwise null.

    Spark's parser stops after the first JSON value and ignores trailing content. To detect it, the body is
    parsed as the first of two items in an array. The second is a sentinel containing the body's hash, which
    the body cannot forge; finding it in second position proves that nothing came between them.
    """
    body_hash = xxhash64(body).cast("string")
    envelope = concat(
        lit('{"items":['), body, lit(',{"seal":"'), body_hash, lit('"}]}')
    )
    schema = (
        f"items array<struct<features {data_type}, seal string>>, unreadable string"
    )

    def extract_features_if_valid(parsed: Column) -> Column:
        request = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        return when(
            isnull(parsed["unreadable"]) & (sentinel["seal"] == body_hash),
            request["features"],
        )

    # Bind the result to a lambda argument so the envelope is parsed once for its three uses.
    return get(
        transform(
            array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)),
            extract_features_if_valid,
        ),
        0,
    )
