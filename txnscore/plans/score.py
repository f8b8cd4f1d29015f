"""Batch scoring jobs for raw transactions and logged requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp, when

from txnscore.functions.timestamps import MICROSECOND_FORMAT
from txnscore.models.registry import PRODUCTION, ModelRegistry, SavedModel
from txnscore.models.scoring import (
    SCORE_COLUMNS,
    score_requests,
    with_feature_vector,
    require_preprocessor,
    score_transactions,
)
from txnscore.operators.features import with_features
from txnscore.operators.requests import request_body
from txnscore.operators.splits import ROW_ID, with_row_id
from txnscore.plans.prepare import read_preprocessor
from txnscore.runtime import ensure_parallelism
from txnscore.schemas import REQUESTS_SCHEMA, SCORING_INPUT_SCHEMA
from txnscore.sources import filesystem
from txnscore.sources.commits import (
    compute_input_fingerprint,
    publish_output,
    resolve_published_path,
)
from txnscore.sources.tables import read_table

RESPONSE_COLUMNS = ("request_id", "received_at", "status", *SCORE_COLUMNS)
JSON_OPTIONS = {"timestampNTZFormat": MICROSECOND_FORMAT}

_RESPONSE_DDL = (
    "request_id bigint, received_at timestamp_ntz, status string, model_version bigint, "
    "probability double, prediction int, request_body string, outcome string"
)


def load_serving_model(
    spark: SparkSession, model_path: str, version: int | None = None
) -> SavedModel:
    """Load the given model version, defaulting to the latest production version."""
    return ModelRegistry(spark, model_path).load(
        version, PRODUCTION if version is None else None
    )


def score(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    output_path: str,
    version: int | None = None,
    preprocessor_path: str | None = None,
    time_format: str | None = None,
) -> DataFrame:
    """Score CSV or Parquet transactions as one batch and publish them with their scores.

    The model's own preprocessor is used unless ``preprocessor_path`` overrides it.
    """
    model = load_serving_model(spark, model_path, version)
    if preprocessor_path:
        model = replace(model, preprocessor=read_preprocessor(spark, preprocessor_path))
    require_preprocessor(model)
    scored = score_transactions(
        read_table(spark, data_path, SCORING_INPUT_SCHEMA, time_format), model
    )
    return spark.read.schema(scored.schema).parquet(
        publish_output(spark, output_path, scored.write.parquet)
    )


def encode_requests(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    requests_path: str,
    version: int | None = None,
) -> DataFrame:
    """Encode raw transactions as preprocessed requests, and append them to the service's input folder.

    A request's id is its transaction's ``row_id``. Requests are stored with an ``origin`` fingerprint of the
    input files and model version, so a rerun appends only missing requests. Return each id with its
    feature vector and request body.
    """
    model = load_serving_model(spark, model_path, version)
    transactions = with_row_id(read_table(spark, data_path, SCORING_INPUT_SCHEMA))
    encoded = with_feature_vector(with_features(transactions), model).select(
        ROW_ID, "features", request_body(col("features")).alias("request_body")
    )
    fingerprint = lit(
        compute_input_fingerprint(spark, [data_path], model_path, model.version)
    ).cast("bigint")
    columns = col(ROW_ID).cast("bigint"), localtimestamp(), "request_body", fingerprint
    requests = encoded.select(*columns).toDF(*REQUESTS_SCHEMA.names, "origin")
    if filesystem.find(spark, requests_path):
        existing = (
            spark.read.schema(requests.schema)
            .parquet(requests_path)
            .where(col("origin") == fingerprint)
        )
        requests = requests.join(existing, "request_id", "left_anti")
    requests.write.mode("append").parquet(requests_path)
    return encoded


def build_responses(requests: DataFrame, model: SavedModel) -> DataFrame:
    """Build a response for each request: ``answered`` with its score, or ``rejected`` with its body and reason."""
    is_ok = col("status") == "ok"
    return score_requests(requests, model).select(
        *RESPONSE_COLUMNS,
        when(~is_ok, col("request_body")).alias("request_body"),
        when(is_ok, "answered").otherwise("rejected").alias("outcome"),
    )


def read_responses(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the :func:`build_responses` output stored by a replay or by the streaming service."""
    return (
        spark.read.options(**JSON_OPTIONS)
        .schema(_RESPONSE_DDL)
        .json(resolve_published_path(spark, output_path))
    )


def replay(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    version: int | None = None,
) -> DataFrame:
    """Replay logged requests against a model version (the latest by default) before it is deployed.

    Answered and rejected requests are published as JSON, partitioned by outcome.
    """
    requests = read_table(spark, requests_path, REQUESTS_SCHEMA)
    responses = build_responses(
        ensure_parallelism(requests), ModelRegistry(spark, model_path).load(version)
    )
    publish_output(
        spark,
        output_path,
        responses.write.options(**JSON_OPTIONS).partitionBy("outcome").json,
    )
    return read_responses(spark, output_path)
