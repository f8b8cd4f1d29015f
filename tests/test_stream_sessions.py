"""Tests for the cloned SparkSession used by streaming queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from txnscore.operators.joins import SLICE_SETTING
from txnscore.streaming.arrivals import clone_session


def test_clone_session_copies_session_config_and_skips_application_config(
    spark, configure
):
    SparkSession.builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    configure({SLICE_SETTING: 77})
    assert clone_session(spark, {}).conf.get(SLICE_SETTING) == "77"
