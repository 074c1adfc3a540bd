"""Tests that skew handling redistributes work for hot keys without changing results."""

from collections import Counter
from math import ceil
from random import Random
from time import monotonic

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from spanloom.operators import export, nodes, services, traces
from spanloom.operators.app_spans import unify_spans
from spanloom.operators.in_task import whole_groups
from spanloom.operators.quantiles import exact_quantiles
from spanloom.operators.skew import (
    KeySet,
    broadcast_if_small,
    top_n_per_group,
    materialize,
    skew_aware_join,
    with_row_number,
    filter_by_keys,
    split_oversized_groups,
    repartition_by_group,
)
from spanloom.operators.timeline import aggregate_preceding, join_asof_forward
from spanloom.sources.readers import Inputs
from spanloom.sources.scratch import stage
from tests.support.compare import assert_same_rows, normalize_rows
from tests.support.plans import get_final_plan, get_plan
from tests.support.rows import app_span, make_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(0, 30_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def table_of(spark, column_names: str, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names.split())
    )


def test_skew_aware_join_triggers_aqe_skew_handling_unlike_plain_join(
    as_if_large, configure, skewed
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key_counts = skewed.groupBy("key").count()
    assert "skew=true" in get_final_plan(
        skew_aware_join(skewed, key_counts, ["key"], "left")
    )
    assert "skew=true" not in get_final_plan(skewed.join(key_counts, "key", "left"))


@pytest.mark.parametrize(
    ("limit_bytes", "is_broadcast"), [(10**7, True), (10**5, False)]
)
def test_broadcast_depends_on_measured_size(
    as_if_large, skewed, limit_bytes, is_broadcast
):
    joined = skewed.join(broadcast_if_small(skewed.select("id"), limit_bytes), "id")
    assert ("BroadcastHashJoin" in get_plan(joined)) == is_broadcast


def test_broadcast_check_uses_uncompressed_size(spark, as_if_large):
    padded = spark.range(1000).selectExpr("id", "repeat('x', 1000) AS padding")
    assert "Broadcast" not in get_plan(
        spark.range(10**6).join(broadcast_if_small(padded, 500_000), "id")
    )


@pytest.mark.parametrize("limit", [100, 2], ids=["listed", "joined"])
def test_filter_by_keys_returns_same_rows_with_in_list_or_join(spark, limit):
    # Synthetic values that exercise quoting and escaping.
    values = ["it's", "back\\slash'", "${x}", "ü", ""]
    df = table_of(spark, "id name", list(enumerate([*values, "other", None])))
    keys_df = materialize(
        table_of(spark, "name", [(value,) for value in [*values, "ü", None]]), limit
    )
    assert bool(keys_df.inputFiles()) == (limit == 2)
    assert_same_rows(
        filter_by_keys(df, keys_df, "name", limit), list(enumerate(values))
    )


@pytest.mark.parametrize("list_limit", [100, 3])
@pytest.mark.parametrize("count", [0, 10])
def test_key_set_filters_rows_when_backed_by_list_or_table(spark, list_limit, count):
    df = spark.range(20)
    keys = KeySet(spark.range(count), ["id"], list_limit)
    assert bool(keys) == bool(count)
    assert_same_rows(keys.select(df), spark.range(count))
    assert_same_rows(keys.select(df, inside=False), spark.range(count, 20))


def test_split_oversized_groups_splits_only_above_limit(skewed):
    regular, oversized = split_oversized_groups(skewed, ["key"], 9_999)
    assert (regular.count(), oversized.count()) == (20_000, 10_000)
    assert split_oversized_groups(skewed, ["key"], 10_000)[1] is None


def test_top_n_per_group_is_exact_for_hot_key(skewed):
    top_rows = top_n_per_group(skewed, ["key"], ["id"], 3).filter("key <= 1")
    assert_same_rows(top_rows, [(0, 0, 1), (3, 0, 2), (6, 0, 3), (1, 1, 1)])


def test_with_row_number_handles_ties_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id % 2 AS key", "if(id % 3 = 0, 7, id % 50) AS value"
    )
    expected = [
        (key, value, row_number)
        for key in (0, 1)
        for row_number, value in enumerate(
            sorted(v for k, v in normalize_rows(df) if k == key)
        )
    ]
    assert_same_rows(with_row_number(df, ["key"], ["value"], "place"), expected)


def test_aggregate_preceding_accumulates_across_time_slices(spark):
    points = [
        (key, time, time % 7)
        for key in "ab"
        for time in Random(key).sample(range(-90, 90), 40)
    ]
    running_sums = aggregate_preceding(
        table_of(spark, "key time amount", points),
        ["key"],
        col("time"),
        col("amount"),
        F.sum,
        name="before",
        slice_width=10,
        keep=col("amount") > 2,
    )

    def sum_preceding(key: str, time: int) -> int | None:
        amounts = [amount for k, t, amount in points if k == key and t < time]
        return sum(amounts) if amounts else None

    assert_same_rows(
        running_sums,
        [(*point, sum_preceding(*point[:2])) for point in points if point[2] > 2],
    )


@pytest.mark.parametrize("slice_width", [1, 8, 1000])
@pytest.mark.in_parallel
def test_join_asof_forward_matches_brute_force(spark, slice_width):
    rng = Random(5)
    keys = ["hot"] * 10 + list("abcdefghijklmnopqrst")
    left = [
        (rng.choice([*keys, "unmatched"]), rng.randint(-60, 60)) for _ in range(400)
    ]
    left += [("hot", 3)] * 200
    right = [
        (rng.choice(keys), rng.randint(-10, 10) * 5, rng.choice("xyz"))
        for _ in range(90)
    ]
    joined = join_asof_forward(
        table_of(spark, "key time", left),
        table_of(spark, "key at value", right),
        ["key"],
        col("time"),
        col("at"),
        ["at", "value"],
        slice_width=slice_width,
    )
    expected = [
        (
            key,
            time,
            *min(
                (row[1:] for row in right if row[0] == key and row[1] >= time),
                default=[None] * 2,
            ),
        )
        for key, time in left
    ]
    assert_same_rows(joined, expected)


def test_join_asof_forward_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left = spark.range(80_000).selectExpr("'hot' AS key", "id AS time")
    right = table_of(spark, "key at", [("hot", 10**6)])
    joined = join_asof_forward(
        left, right, ["key"], col("time"), col("at"), ["at"], slice_width=100
    )
    partition_counts = joined.groupBy(spark_partition_id()).agg(
        F.count("at").alias("matched")
    )
    sizes = [row.matched for row in partition_counts.collect()]
    assert sum(sizes) == 80_000 and max(sizes) < 15_000


@pytest.mark.parametrize("bin_limit", [10_000, 100], ids=["whole bins", "sliced bins"])
@pytest.mark.in_parallel
def test_exact_quantiles_match_sort_based_reference(spark, bin_limit):
    rng = Random(9)
    groups = {
        "spread": [round(rng.lognormvariate(10, 3)) for _ in range(2000)],
        "one bin": rng.sample(range(10**15, 10**15 + 5000), 1000),
        "signed": [rng.randint(-50, 50) for _ in range(100)],
        "copies": [7] * 500 + [8] * 5,
        "extremes": [-(2**63), 2**63 - 1, 2**63 - 2, None],
        "twenty": list(range(20)),
        "only nulls": [None, None],
    }
    percentiles = {"p0": 0, "p50": 50, "p95": 95, "p99": 99, "p100": 100}
    df = table_of(
        spark,
        "name value",
        [(name, v) for name, values in groups.items() for v in values],
    )

    def compute_quantiles(values: list) -> list:
        ordered = sorted(value for value in values if value is not None) or [None]
        return [
            ordered[max(ceil(p * len(ordered) / 100), 1) - 1]
            for p in percentiles.values()
        ]

    assert_same_rows(
        exact_quantiles(
            df, ["name"], "value", percentiles, {"rows": (F.sum, lit(1))}, bin_limit
        ),
        [
            (name, len(values), *compute_quantiles(values))
            for name, values in groups.items()
        ],
    )


@pytest.fixture
def many_calls(spark, configure):
    """Build 150,000 synthetic traces, each one call from node a to b, and set shuffle partitions to 1."""
    configure({"spark.sql.shuffle.partitions": "1"})
    return spark.range(300_000).selectExpr(
        "string(id div 2) AS trace_id",
        "CAST(id % 2 + 1 AS decimal(20,0)) AS span_id",
        "CAST(id % 2 AS decimal(20,0)) AS parent_span_id",
        "'step' AS operation_name",
        "id AS start_time_us",
        "id + 10 AS finish_time_us",
        "if(id % 2 = 0, 'a', 'b') AS hostname",
    )


def get_partition_sizes(df, size_expr: str = "count(*)") -> list[int]:
    return [
        row[1]
        for row in df.groupBy(spark_partition_id()).agg(expr(size_expr)).collect()
    ]


@pytest.mark.parametrize("rows_per_core", [0, 2000, 8000])
def test_repartition_by_group_bounds_partition_size_as_input_grows(
    spark, rows_per_core
):
    count = rows_per_core * spark.sparkContext.defaultParallelism
    repartitioned = repartition_by_group(
        spark.range(count).selectExpr("id div 2 AS key"), ["key"], 1000
    )
    sizes = get_partition_sizes(repartitioned)
    assert sum(sizes) == count and all(size < 1300 for size in sizes)
    assert sum(get_partition_sizes(repartitioned, "count(DISTINCT key)")) == count // 2


def test_trace_integrity_bounds_partition_size(many_calls):
    sizes = get_partition_sizes(traces.trace_integrity(many_calls), "sum(row_count)")
    assert sum(sizes) == 300_000 and max(sizes) < 110_000


def test_node_call_skew_bounds_partition_size(many_calls, monkeypatch):
    sizes = []

    def measure_and_stage(calls):
        sizes.extend(get_partition_sizes(calls))
        return stage(calls)

    monkeypatch.setattr(nodes, "stage", measure_and_stage)
    assert_same_rows(
        nodes.node_call_skew(many_calls), [("a", "b", 150_000, 150_000, 1.0)]
    )
    assert sum(sizes) == 150_000 and max(sizes) < 55_000


@pytest.mark.parametrize(
    ("caller", "median"),
    [("id", 1.0), ("1", 149_999.0)],
    ids=["many callers", "one caller"],
)
def test_node_call_skew_bounds_partition_size_for_oversized_trace(
    spark, configure, monkeypatch, caller, median
):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxPartitionBytes": "4m"}
    )
    # A single synthetic trace with 150,000 calls from node a to b.
    span_log = spark.range(300_000).selectExpr(
        "'reused' AS trace_id",
        "CAST(id + 1 AS decimal(20,0)) AS span_id",
        f"CAST(if(id % 2 = 0, 0, {caller}) AS decimal(20,0)) AS parent_span_id",
        "'step' AS operation_name",
        "id AS start_time_us",
        "id + 10 AS finish_time_us",
        "if(id % 2 = 0, 'a', 'b') AS hostname",
    )
    sizes = []

    def measure_and_stage(calls):
        sizes.extend(get_partition_sizes(calls))
        return stage(calls)

    monkeypatch.setattr(nodes, "stage", measure_and_stage)
    assert_same_rows(
        nodes.node_call_skew(span_log), [("a", "b", 150_000, 150_000, median)]
    )
    assert sum(sizes) == 150_000 and max(sizes) < 55_000


@pytest.mark.in_parallel
@pytest.mark.parametrize("copies", [1, 20])
def test_oversized_traces_deduplicate_spans_and_do_not_join_on_null_ids(spark, copies):
    spans = [
        (1, 0, "step", 0, 100, "a"),
        (1, 0, "step", 0, 50, "superseded"),
        (2, 1, "step", 10, 20, "b"),
        (3, 1, "step", 90, 111, "b"),
        (4, 9, "step", 0, 1, "orphan"),
        (None, 0, "step", 0, 1, "no id"),
    ]
    span_log = table_of(
        spark,
        "trace_id span_id parent_span_id operation_name start_time_us finish_time_us hostname",
        [(trace_id, *span) for trace_id in ("reused", None) for span in spans] * copies,
    )
    assert_same_rows(
        nodes.node_call_skew(span_log, trace_limit=5), [("a", "b", 2, 1, -35.0)]
    )


def test_whole_groups_never_splits_a_group_or_loses_a_row():
    keys = sorted(Random(1).choices([0, 1, 2, 2, 2, 2, 3, 4, 5], k=200))
    batches = pa.table({"key": keys}).to_batches(7)
    chunks = [
        chunk["key"].to_pylist()
        for chunk in whole_groups(batches, ["key"], chunk_rows=10)
    ]
    assert [key for chunk in chunks for key in chunk] == keys
    assert len(chunks) > 1
    assert set(Counter(key for chunk in chunks for key in set(chunk)).values()) == {1}


@pytest.mark.in_parallel
@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("span_log", traces.trace_integrity),
        ("span_log", nodes.node_call_skew),
        ("app_spans", services.service_reach),
    ],
)
def test_oversized_trace_fallback_returns_same_result(spark, awkward_dir, table, job):
    df = getattr(Inputs(spark, awkward_dir), table)
    assert_same_rows(job(df, trace_limit=6), job(df))


@pytest.mark.in_parallel
def test_oversized_trace_fallback_returns_same_dependencies(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    spans = unify_spans(inputs.app_spans, inputs.span_log)
    assert_same_rows(
        services.service_dependencies(spans, 14), services.service_dependencies(spans)
    )


@pytest.mark.in_parallel
def test_oversized_trace_fallback_exports_same_batches(spark, awkward_dir):
    def export_batches(trace_limit: int):
        batches = export.export_trace_batches(
            Inputs(spark, awkward_dir).span_log, 4, trace_limit
        )
        return batches.select("traceId", "batch_num", "spans.id", "spans.timestamp")

    assert_same_rows(export_batches(6), export_batches(1000))


@pytest.mark.in_parallel
@pytest.mark.parametrize("trace_limit", [100_000, 5], ids=["in a task", "with joins"])
@pytest.mark.parametrize("length", [70, 50_000])
def test_service_reach_traverses_long_cycle(spark, length, trace_limit):
    names = {1: "first", 40: "far"}
    cycle = [
        app_span(n, n - 1 or length, names.get(n, "between"))
        for n in range(1, length + 1)
    ]
    start_time = monotonic()
    reach = services.service_reach(make_df(spark, "app_spans", cycle), trace_limit)
    hops = {
        (upstream, downstream): count
        for upstream, downstream, count, _ in normalize_rows(reach)
    }
    assert (hops["first", "far"], hops["far", "first"], len(hops)) == (
        39,
        length - 39,
        6,
    )
    assert length > trace_limit or monotonic() - start_time < 120
