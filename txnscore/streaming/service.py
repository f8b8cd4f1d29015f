"""Streaming scoring service and hourly monitoring. The model is loaded once at startup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from txnscore.models.scoring import score_requests
from txnscore.plans.score import JSON_OPTIONS, build_responses, load_serving_model
from txnscore.schemas import REQUESTS_SCHEMA
from txnscore.streaming.arrivals import (
    SMALL_STATE_CONF,
    FileStreamSource,
    open_upsert_table,
    start_upsert_stream,
    clone_session,
)


def serve(
    spark: SparkSession,
    source: FileStreamSource,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    version: int | None = None,
) -> StreamingQuery:
    """Score incoming requests and write JSON responses. Rejected requests are kept with their body and reason."""
    model = load_serving_model(spark, model_path, version)
    responses = build_responses(source.read(spark, REQUESTS_SCHEMA), model)
    writer = (
        responses.writeStream.format("json")
        .options(**JSON_OPTIONS, path=output_path)
        .partitionBy("outcome")
    )
    return source.start(writer, checkpoint_path)


def monitor(
    spark: SparkSession,
    source: FileStreamSource,
    model_path: str,
    table_path: str,
    checkpoint_path: str,
    version: int | None = None,
) -> StreamingQuery:
    """Count requests, rejections and high-risk predictions per hourly window. Late data updates past windows."""
    requests = source.read(clone_session(spark, SMALL_STATE_CONF), REQUESTS_SCHEMA)
    scored = score_requests(requests, load_serving_model(spark, model_path, version))
    windowed = scored.groupBy(window("received_at", "1 hour")).agg(
        count("*").alias("requests"),
        count_if(col("status") != "ok").alias("rejected"),
        count_if(col("prediction") == 1).alias("high_risk"),
        avg("probability").alias("mean_probability"),
    )
    hourly_metrics = windowed.select(
        col("window.start").alias("hour_start"), *windowed.columns[1:]
    )
    return start_upsert_stream(
        hourly_metrics,
        open_upsert_table(spark, table_path, ["hour_start"]),
        source,
        checkpoint_path,
    )


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the hourly metrics table maintained by :func:`monitor`."""
    return open_upsert_table(spark, table_path, ["hour_start"]).read()
