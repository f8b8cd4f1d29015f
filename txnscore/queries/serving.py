"""Model serving queries: encode, decode and score requests, and monitor the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.requests import decode
from txnscore.plans.score import (
    RESPONSE_COLUMNS,
    encode_requests,
    read_responses,
    replay,
)
from txnscore.queries.scoring import PRODUCTION_VERSION_SQL, SCORED_SQL
from txnscore.runtime import new_scratch_path, ensure_parallelism
from txnscore.sources.tables import load_table, get_table_path
from txnscore.streaming.arrivals import create_table_stream_source
from txnscore.streaming.service import monitor, read_hourly_counts, serve

# 11 numeric features and 11 one-hot indicators.
_REQUEST_FEATURE_COUNT = 22


def encode_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scoring request for each new transaction and return the feature vectors and JSON request bodies."""
    input_path = get_table_path(data_dir, "new_txns")
    models_path = get_table_path(data_dir, "saved_models")
    return encode_requests(
        spark, input_path, models_path, new_scratch_path(spark, "requests")
    )


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged requests into feature vectors, with an error status for invalid requests."""
    decoded = decode(
        ensure_parallelism(load_table(spark, data_dir, "score_requests")),
        _REQUEST_FEATURE_COUNT,
    )
    return decoded.select(
        "request_id", "received_at", "status", "feature_count", "features"
    )


DECODED_REQUESTS_SQL = r"""
WITH members AS (
    SELECT request_id, received_at, if(json_valid(request_body), request_body, NULL) -> '$.features' AS member
    FROM score_requests),
parsed AS (
    SELECT *, [if(regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(x AS DOUBLE), NULL)
               FOR x IN json_extract_string(if(json_type(member) = 'ARRAY', member, NULL), '$[*]')] AS numbers
    FROM members)
SELECT request_id, received_at,
       CASE WHEN numbers IS NULL THEN 'bad_body'
            WHEN len([x FOR x IN numbers IF isfinite(x)]) < len(numbers) THEN 'bad_element'
            WHEN len(numbers) <> 22 THEN 'bad_length' ELSE 'ok' END AS status,
       len(numbers)::INT AS feature_count, if(status = 'ok', numbers, NULL) AS features
FROM parsed
"""
_RESPONSES_SQL_TEMPLATE = f"""
WITH RECURSIVE
vectors AS MATERIALIZED (SELECT *, row_number() OVER () AS id, {{}} AS model_version FROM ({DECODED_REQUESTS_SQL})),
{SCORED_SQL}
SELECT request_id, received_at, status, model_version, probability, prediction FROM scored
"""


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged requests against the latest model version and return the stored responses."""
    requests_path = get_table_path(data_dir, "score_requests")
    models_path = get_table_path(data_dir, "saved_models")
    return replay(
        spark, requests_path, models_path, new_scratch_path(spark, "replay")
    ).select(*RESPONSE_COLUMNS)


REPLAYED_RESPONSES_SQL = _RESPONSES_SQL_TEMPLATE.format(
    "(SELECT max(model_version) FROM saved_models)"
)


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the production model and return the stored responses."""
    work_dir = new_scratch_path(spark, "service")
    source = create_table_stream_source(data_dir, "score_requests")
    models_path = get_table_path(data_dir, "saved_models")
    serve(
        spark, source, models_path, f"{work_dir}/responses", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_responses(spark, f"{work_dir}/responses").select(*RESPONSE_COLUMNS)


SERVED_RESPONSES_SQL = _RESPONSES_SQL_TEMPLATE.format(PRODUCTION_VERSION_SQL)


def request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the request stream and return hourly counts of requests, rejections and high-risk predictions."""
    work_dir = new_scratch_path(spark, "monitor")
    source = create_table_stream_source(data_dir, "score_requests")
    models_path = get_table_path(data_dir, "saved_models")
    monitor(
        spark, source, models_path, f"{work_dir}/hours", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_hourly_counts(spark, f"{work_dir}/hours")


HOURLY_REQUEST_COUNTS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (status <> 'ok') AS rejected, count(*) FILTER (prediction = 1) AS high_risk,
       avg(probability) AS mean_probability
FROM ({SERVED_RESPONSES_SQL})
GROUP BY 1
"""
