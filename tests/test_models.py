"""Tests for model accuracy on held-out data and for data leakage during training."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, log

from spanloom import conventions
from spanloom.functions.times import DAY_US, HOUR_US, epoch_us
from spanloom.models import forecast, query_predictions, workload_classes
from spanloom.plans import learning, shared_sql
from spanloom.plans.defaults import FORECAST_FROM, TRAIN_BEFORE
from spanloom.sources.readers import Inputs
from tests.support import rows
from tests.support.compare import assert_same_rows, connect, normalize_rows

pytestmark = pytest.mark.in_parallel

SPLIT_US = epoch_us(TRAIN_BEFORE)
FORECAST_US = epoch_us(FORECAST_FROM)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    return normalize_rows(connect(data_dir).sql(sql).to_arrow_table())


def area_under_roc(scored: pd.DataFrame) -> float:
    failures = scored.failed.sum()
    rank_sum = scored.risk.rank()[scored.failed].sum()
    return (
        (rank_sum - failures * (failures + 1) / 2) / failures / (len(scored) - failures)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_beats_median_baseline(spark, sample_dir, scale):
    examples_sql = f"""
        SELECT trace_id, span_id, {shared_sql.DURATION_US} / 1000 AS ms
        FROM {shared_sql.QUERY_SPANS}
        WHERE {shared_sql.STATEMENT} <> '' AND ms > 0 AND start_time_us"""
    data_dir = sample_dir(scale)
    predictions = learning.predict_query_duration(spark, data_dir)
    assert_same_rows(
        predictions.drop("predicted_ms"),
        run_reference_sql(data_dir, f"{examples_sql} >= {SPLIT_US}"),
    )

    median = np.median(
        [row[-1] for row in run_reference_sql(data_dir, f"{examples_sql} < {SPLIT_US}")]
    )
    scored = predictions.toArrow().to_pandas()
    model_error, baseline_error = (
        np.abs(np.log(ms / scored.actual_ms)).mean()
        for ms in (scored.predicted_ms, median)
    )
    assert model_error <= 0.6 * baseline_error


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.65), ("sf0.1", 0.75)])
def test_failure_model_meets_min_auc(spark, sample_dir, scale, least_area):
    data_dir = sample_dir(scale)
    risks = learning.predict_query_failure(spark, data_dir)
    labels_sql = f"""
        SELECT * FROM (
            SELECT trace_id, span_id, (
                SELECT type > 2 FROM query_log
                WHERE query_log.query_id = span.query_id AND query_log.hostname = span.hostname
                  AND type > 1 AND epoch_us(event_time_microseconds) >= start_time_us
                ORDER BY event_time_microseconds, type LIMIT 1
            ) AS failed
            FROM {shared_sql.QUERY_SPANS} span WHERE query_id <> '' AND start_time_us >= {SPLIT_US}
        ) WHERE failed IS NOT NULL"""
    assert_same_rows(risks.drop("risk"), run_reference_sql(data_dir, labels_sql))
    scored = risks.toArrow().to_pandas()
    assert scored.risk.between(0, 1).all()
    assert area_under_roc(scored) >= least_area


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir):
    inputs = Inputs(spark, sample_dir("sf0.001"))
    slower_span_log = inputs.span_log.withColumn(
        "finish_time_us",
        expr(
            f"if(start_time_us < {SPLIT_US}, finish_time_us, 2 * finish_time_us - start_time_us)"
        ),
    )
    is_after_split = f"unix_micros(event_time) > {SPLIT_US + 3 * DAY_US}"
    failing_query_log = inputs.query_log.withColumn(
        "type", expr(f"if(type = 2 AND {is_after_split}, 4, type)")
    )

    def predict(span_log, query_log) -> list[float]:
        durations = query_predictions.predict_query_duration(
            span_log, TRAIN_BEFORE
        ).drop("actual_ms")
        risks = query_predictions.predict_query_failure(
            span_log, query_log, TRAIN_BEFORE
        ).drop("failed")
        return [
            row[-1]
            for result in (durations, risks)
            for row in sorted(normalize_rows(result))
        ]

    assert predict(slower_span_log, failing_query_log) == pytest.approx(
        predict(inputs.span_log, inputs.query_log)
    )


@pytest.mark.parametrize(
    ("past_examples", "duration", "risk"), [(0, None, None), (1, 1.0, 0.0)]
)
def test_predictions_with_empty_or_single_row_training_set(
    spark, tmp_path, past_examples, duration, risk
):
    train_spans = [
        rows.query_span(1, "q", 0, {conventions.STATEMENT: "SELECT 1"})
    ] * past_examples
    unseen_span = rows.query_span(
        2, "q", SPLIT_US, {conventions.STATEMENT: "???"}, host="new"
    )
    events = [rows.event("q", "q", SPLIT_US, host=host) for host in ("a", "new")]
    data_dir = rows.write_tables(
        tmp_path, span_log=[*train_spans, unseen_span], query_log=events
    )
    assert [
        row.predicted_ms
        for row in learning.predict_query_duration(spark, data_dir).collect()
    ] == [duration]
    assert [
        row.risk for row in learning.predict_query_failure(spark, data_dir).collect()
    ] == [risk]


def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir):
    for job in (
        learning.predict_query_duration,
        learning.predict_query_failure,
        learning.forecast_span_rate,
    ):
        predictions = np.array(
            [row[-1] for row in job(spark, awkward_dir).collect()], dtype=float
        )
        assert (
            len(predictions)
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_clusters_explain_most_of_the_variance(spark, sample_dir, scale):
    clustered = learning.cluster_traces(spark, sample_dir(scale))
    features_sql = f"""
        SELECT trace_id, count(*), count(*) FILTER (operation_name = 'query'),
               count(DISTINCT hostname), greatest(max({shared_sql.DURATION_US}), 0) / 1000
        FROM span_log GROUP BY trace_id"""
    assert_same_rows(
        clustered.drop("cluster_id"), run_reference_sql(sample_dir(scale), features_sql)
    )

    traces = clustered.toArrow().to_pandas()
    points = np.log1p(traces[list(workload_classes.FEATURES)])
    inertia = (
        (points - points.groupby(traces.cluster_id).transform("mean"))
        .pow(2)
        .sum()
        .sum()
    )
    assert set(traces.cluster_id) <= set(range(8))
    assert inertia <= 0.15 * (points - points.mean()).pow(2).sum().sum()


@pytest.mark.parametrize(
    ("lengths", "expected"), [([5, 5], [0, 0]), ([5, 10**9, 5], [0, 1, 0])]
)
def test_clustering_with_fewer_distinct_points_than_clusters(spark, lengths, expected):
    span_log = [
        rows.span(1, finish=duration_us, in_trace=i)
        for i, duration_us in enumerate(lengths)
    ]
    clustered = workload_classes.cluster_traces(
        rows.make_df(spark, "span_log", span_log)
    )
    assert [
        row.cluster_id for row in clustered.orderBy("trace_id").collect()
    ] == expected


def test_forecast_beats_per_host_mean_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    forecast_df = learning.forecast_span_rate(spark, data_dir)
    horizon_filter = (
        f"start_time_us BETWEEN {FORECAST_US} AND {FORECAST_US + 7 * DAY_US - 1}"
    )
    actuals_sql = f"""
        SELECT hostname, {shared_sql.START_HOUR}, count(*) FROM span_log
        WHERE {horizon_filter} GROUP BY ALL"""
    assert_same_rows(
        forecast_df.drop("forecast").where("actual_count > 0"),
        run_reference_sql(data_dir, actuals_sql),
    )

    history_filter = (
        f"start_time_us BETWEEN {FORECAST_US - 21 * DAY_US} AND {FORECAST_US - 1}"
    )
    host_means = dict(
        run_reference_sql(
            data_dir,
            f"SELECT hostname, count(*) / 504 FROM span_log WHERE {history_filter} GROUP BY 1",
        )
    )
    scored = forecast_df.toArrow().to_pandas()
    assert len(scored) == 168 * len(host_means)
    mae = (scored.forecast - scored.actual_count).abs().mean()
    assert (
        mae
        <= 0.85 * (scored.hostname.map(host_means) - scored.actual_count).abs().mean()
    )


def test_forecast_reproduces_seasonality_and_ignores_future_data(spark):
    def hourly_volume(hour: int) -> int:
        return (3 if hour % 24 == 9 else 1) * (2 if hour // 24 % 7 < 5 else 1)

    past = [
        rows.span(1, start=FORECAST_US + h * HOUR_US)
        for h in range(-336, 0)
        for _ in range(hourly_volume(h))
    ]
    future = [
        rows.span(1, start=FORECAST_US, host=host) for host in ["a"] * 500 + ["new"]
    ]
    forecast_df = forecast.forecast_span_rate(
        rows.make_df(spark, "span_log", past + future), FORECAST_FROM
    )
    forecasts = [row.forecast for row in forecast_df.orderBy("hour_start").collect()]
    assert forecasts == pytest.approx([hourly_volume(hour) for hour in range(168)])


def test_injected_slowdowns_are_detected_with_correct_root_cause(spark, tmp_path):
    rng = Random(4)
    app_spans, span_log = [], []
    for i in range(96 * 24):
        hour, host = i // 24, rng.choice("abc")
        start = FORECAST_US + hour * HOUR_US + i
        version = "2" if 20 <= hour < 30 and i % 2 else "1"
        query_us = round(
            rng.lognormvariate(7, 0.3) * (5 if 60 <= hour < 66 and host == "b" else 1)
        )
        pay_us = query_us + round(
            rng.lognormvariate(11, 0.3) * (4 if version == "2" else 1)
        )
        shop_us = pay_us + round(rng.lognormvariate(8, 0.3))
        common = {"in_trace": i, "started_at": rows.micros_to_datetime(start)}
        version_attrs = {conventions.SERVICE_VERSION: version}
        app_spans += [
            rows.app_span(1, 0, "shop", duration_ns=shop_us * 1000, **common),
            rows.app_span(
                2,
                1,
                "pay",
                duration_ns=pay_us * 1000,
                resource_attributes=version_attrs,
                **common,
            ),
        ]
        span_log.append(rows.span(3, 2, start, start + query_us, "query", host, i))
    data_dir = rows.write_tables(
        tmp_path,
        app_spans=app_spans,
        span_log=span_log,
        query_log=[rows.event("q", "q", FORECAST_US + 62 * HOUR_US, kind=4, host="b")],
        topology=[rows.node("a", 1), rows.node("b", 2)],
    )

    causes = learning.rank_slowdown_causes(spark, data_dir).toArrow().to_pandas()
    assert "shop" not in set(causes.cause)
    top_causes = causes[causes.cause_rank == 1].set_index("affected_service")
    assert top_causes.cause.to_dict() == {
        "shop": "pay 2",
        "pay": "pay 2",
        conventions.DATABASE_SERVICE: "b",
    }
    assert top_causes.failed_count[conventions.DATABASE_SERVICE] == 1
    assert top_causes.slowdown["pay"] == pytest.approx(4, rel=0.1)
    for service, hours in {
        "pay": (20, 30),
        conventions.DATABASE_SERVICE: (60, 66),
    }.items():
        detected_period = (
            top_causes.period_start[service],
            top_causes.period_end[service],
        )
        assert detected_period == tuple(
            FORECAST_FROM + timedelta(hours=hour) for hour in hours
        )


@pytest.mark.parametrize("factor", [1, 4], ids=["quiet", "all nodes slow"])
def test_reports_all_slow_nodes_without_false_positives(spark, tmp_path, factor):
    rng = Random(1)
    hosts = [f"node {i}" for i in range(14)]
    span_log = []
    for i in range(72 * 70):
        hour = i // 70
        start = FORECAST_US + hour * HOUR_US
        duration_us = round(
            rng.lognormvariate(7, 0.3) * (factor if 40 <= hour < 46 else 1)
        )
        span_log.append(
            rows.span(1, 0, start, start + duration_us, "query", hosts[i % 14], i)
        )
    data_dir = rows.write_tables(tmp_path, span_log=span_log)
    causes = learning.rank_slowdown_causes(spark, data_dir).collect()
    slow_nodes = {row.cause for row in causes if row.cause_kind == "node"}
    assert (slow_nodes, bool(causes)) == (
        (set(hosts), True) if factor > 1 else (set(), False)
    )


def test_duration_model_is_accurate_for_rare_tables_at_high_cardinality(spark):
    rng = Random(2)
    durations_us = {
        f"table_{n}": rng.choice([1_000, 10_000, 100_000]) for n in range(6000)
    }

    def make_span(table: str, start: int) -> dict:
        attributes = {conventions.STATEMENT: f"SELECT x FROM {table}"}
        return rows.query_span(
            1, "q", start, attributes, finish=start + durations_us[table]
        )

    span_log = [
        make_span(table, start)
        for table in durations_us
        for start in (SPLIT_US - DAY_US, SPLIT_US)
    ]
    span_log += [make_span("table_0", SPLIT_US - DAY_US)] * 5000
    predicted = query_predictions.predict_query_duration(
        rows.make_df(spark, "span_log", span_log), TRAIN_BEFORE
    )
    errors = predicted.select(
        F.abs(log(col("predicted_ms") / col("actual_ms"))).alias("ln")
    )
    count, mean_error, max_error = errors.agg(
        F.count("*"), avg("ln"), F.max("ln")
    ).first()
    assert count == 6000 and mean_error < 0.2 and max_error < 0.5
