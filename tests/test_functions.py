"""Test parsing of numbers, timestamps, CSV records and requests. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import json
import random

import pytest
from pyspark.sql.functions import col, transform

from tests.samples import INF, NAN, ts, make_single_column_df
from txnscore.functions.csv_fields import split_record, unquote
from txnscore.functions.numbers import finite, parse_decimal, parse_whole
from txnscore.functions.timestamps import parse_iso_timestamp, parse_plain_timestamp
from txnscore.operators.features import parse_times
from txnscore.operators.requests import decode, request_body


def apply_to_values(spark, column_fn, values, data_type="string"):
    return [
        row[0]
        for row in make_single_column_df(spark, values, data_type)
        .select(column_fn(col("x")))
        .collect()
    ]


def assert_parses(spark, parser, expected):
    assert dict(zip(expected, apply_to_values(spark, parser, expected))) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_non_finite_numbers_become_null(spark):
    assert apply_to_values(
        spark, finite, [1.5, -1e308, NAN, INF, -INF, None], "double"
    ) == [1.5, -1e308, *[None] * 4]


def test_parses_decimals(spark, either_sql_mode):
    valid = {"1.5": 1.5, " -2e3 ": -2000.0, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01}
    invalid = [
        "",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,5",
        "1 2",
        "\t1",
        "1\n",
        "١",
    ]
    assert_parses(spark, parse_decimal, valid | dict.fromkeys(invalid))


def test_parses_integers_without_precision_loss(spark, either_sql_mode):
    valid = {
        "35": 35,
        " +35.0 ": 35,
        "3.5e1": 35,
        "3500e-2": 35,
        "0e999999999999": 0,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
        "7." + "0" * 60: 7,
    }
    invalid = [
        "35.5",
        "35." + "0" * 50 + "1",
        "9223372036854775808",
        "1e19",
        "1e-999999999",
        "1e999999999999",
        "3k",
    ]
    assert_parses(spark, parse_whole, valid | dict.fromkeys(invalid))


def test_iso_timestamps_preserve_wall_clock_time(spark, either_sql_mode):
    valid = {
        "2024-03-10T02:30:00Z": ts("2024-03-10 02:30"),
        " 2024-02-29 10:00:00.25+03:00 ": ts("2024-02-29 10:00:00.250"),
        "2024-05-01": ts("2024-05-01"),
    }
    invalid = [
        "2025-02-29",
        "2024-05-01Z",
        "2024-05-01T24:00:00",
        "2024-05-01t10:00:00",
        "2024-5-1",
        "2024-05-01 10:00",
    ]
    assert_parses(
        spark,
        parse_iso_timestamp,
        valid | dict.fromkeys([*invalid, "2024-05-01T10:00:00.1234567"]),
    )


def test_plain_timestamps_require_exact_format(spark):
    invalid = [
        "2024-05-01T10:00:00Z",
        " 2024-05-01",
        "2024-05-01 10:00:00.5",
        "2024-04-31",
        "0000-01-01",
    ]
    assert_parses(
        spark,
        parse_plain_timestamp,
        {"2024-05-01T10:00:00": ts("2024-05-01 10:00")} | dict.fromkeys(invalid),
    )


def test_strict_mode_fails_on_invalid_text_but_not_on_missing_text(spark):
    parsed_df = parse_times(
        make_single_column_df(spark, ["2024-05-01", "  ", None], "string"),
        "x",
        strict=True,
    )
    assert [row["status"] for row in parsed_df.collect()] == [
        "ok",
        "missing",
        "missing",
    ]
    with pytest.raises(Exception, match="not a valid time: soon"):
        parse_times(
            make_single_column_df(spark, ["soon"], "string").repartition(1),
            "x",
            strict=True,
        ).select("parsed_at").collect()


def test_split_record_matches_stdlib_csv_reader(spark):
    def parse_with_stdlib(line):
        try:
            return next(csv.reader([line], strict=True)) or None
        except csv.Error:
            return None

    rng = random.Random(1)
    lines = ["".join(rng.choices('ab"", \\', k=rng.randrange(9))) for _ in range(3000)]
    lines += ['"' + 'long "" note, ' * 5000 + '",end', ",".join(['"a"'] * 20_000)]
    actual = apply_to_values(
        spark, lambda line: transform(split_record(line), unquote), lines
    )
    assert actual == [parse_with_stdlib(line) for line in lines]


REQUESTS = {
    '{"features": [1, 2.5E-1]}': ("ok", 2, [1.0, 0.25]),
    '\n{ "features" :[" 1.5 ", "-3"], "x": {"features": [1]} }\t': (
        "ok",
        2,
        [1.5, -3.0],
    ),
    '{"features": 7, "features": [1, 2]}': ("ok", 2, [1.0, 2.0]),
    '{"\\u0066eatures": [1, 2], "seal": {"a": 1, "a": 2}, "unreadable": 1, "items": 2}': (
        "ok",
        2,
        [1.0, 2.0],
    ),
    '{"features": []}': ("bad_length", 0, None),
    '{"features": [1, 2, 3]}': ("bad_length", 3, None),
    '{"features": [null]}': ("bad_element", 1, None),
    **{
        f'{{"features": [1, {element}]}}': ("bad_element", 2, None)
        for element in (
            "true",
            "[1]",
            '{"a": 1}',
            '{"a": 1, "a": 2}',
            '""',
            '"NaN"',
            "1e999",
            '"1f"',
        )
    },
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "{}",
            "[1, 2]",
            '[{"features": [1, 2]}]',
            '{"Features": [1, 2]}',
            '{"features": null}',
            '{"features": "[1, 2]"}',
            '{"features": [1, 2], "features": 7}',
            '{"features": [1, 2]',
            '{"features": [1, 2]} and more',
            '{"features": [1, 2]}]}',
            '{"features": [1, 2]}, {"features": [1, 2]}',
            "{'features': [1, 2]}",
            '{"features": [1, 2,]}',
            '{"features": [01, 2]}',
            '{"features": [+1, 2]}',
            '{"features": [1., 2]}',
            '{"features": [NaN, 2]}',
        ],
        ("bad_body", None, None),
    ),
}


def test_requests_are_decoded_strictly(spark, either_sql_mode):
    decoded_df = decode(
        make_single_column_df(spark, REQUESTS, "string", "request_body"),
        feature_count=2,
    )
    assert {row[0]: tuple(row[1:]) for row in decoded_df.collect()} == REQUESTS


def test_request_bodies_round_trip_exactly(spark):
    rng = random.Random(2)
    vectors = [
        [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(3)]
        for _ in range(300)
    ]
    requests_df = make_single_column_df(spark, vectors, "array<double>").select(
        request_body(col("x")).alias("request_body")
    )
    rows = decode(requests_df, 3).collect()
    assert [row["features"] for row in rows] == vectors
    assert [json.loads(row["request_body"]) for row in rows] == [
        {"features": vector} for vector in vectors
    ]
