"""Jobs that fit a model to the logs and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spanloom.models import forecast, query_predictions, slowdowns, workload_classes
from spanloom.plans.defaults import FORECAST_FROM, TRAIN_BEFORE
from spanloom.sources.readers import Inputs


def predict_query_duration(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on traces before ``train_before`` and predict query durations for later traces."""
    return query_predictions.predict_query_duration(
        Inputs(spark, data_dir).span_log, train_before
    )


def predict_query_failure(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on queries before ``train_before`` and score the failure risk of later queries."""
    inputs = Inputs(spark, data_dir)
    return query_predictions.predict_query_failure(
        inputs.span_log, inputs.query_log, train_before
    )


def cluster_traces(spark: SparkSession, data_dir: str, classes: int = 8) -> DataFrame:
    """Cluster traces into workload classes by size, fan-out and duration."""
    return workload_classes.cluster_traces(Inputs(spark, data_dir).span_log, classes)


def forecast_span_rate(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return one week of forecast and actual hourly span counts for each node."""
    return forecast.forecast_span_rate(Inputs(spark, data_dir).span_log, start)


def rank_slowdown_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of anomalous latency and rank the most likely causes of each."""
    inputs = Inputs(spark, data_dir)
    return slowdowns.rank_slowdown_causes(
        inputs.app_spans, inputs.span_log, inputs.query_log, inputs.topology
    )
