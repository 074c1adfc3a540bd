"""Cluster traces into workload classes by size, host count and duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lit,
    log1p,
    struct,
)

from spanloom.functions.spans import busy_us, is_query
from spanloom.functions.times import MILLISECOND_US
from spanloom.sources.scratch import stage

FEATURES = ("span_count", "query_count", "host_count", "longest_ms")

# Width, in log space, of the grid cells used to bin traces for training.
GRID_STEP = 0.1


def extract_trace_features(log: DataFrame) -> DataFrame:
    """Compute each trace's span, query and distinct host counts and its longest span duration."""
    return log.groupBy("trace_id").agg(
        count("*").alias("span_count"),
        count_if(is_query()).alias("query_count"),
        count_distinct("hostname").alias("host_count"),
        (F.max(busy_us()) / MILLISECOND_US).alias("longest_ms"),
    )


def cluster_traces(log: DataFrame, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Return each trace's features and k-means cluster, numbered from lightest to heaviest load.

    Features are log1p-transformed. The model is trained on weighted grid cells, whose count barely
    grows with the input size. Each trace is then assigned using its exact feature vector.
    """
    traces = stage(extract_trace_features(log))
    log_features = [log1p(feature) for feature in FEATURES]
    grid_cells = stage(
        traces.groupBy(*[floor(feature / GRID_STEP) for feature in log_features])
        .agg(array(*map(avg, log_features)).alias("mean"), count("*").alias("weight"))
        .select(array_to_vector("mean").alias("features"), "weight")
    )
    num_clusters = min(num_clusters, grid_cells.count())
    if num_clusters < 2:
        return traces.withColumn("cluster_id", lit(0))
    model = KMeans(
        k=num_clusters, seed=seed, weightCol="weight", tol=GRID_STEP / 10
    ).fit(grid_cells)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    return traces.withColumn("cluster_id", _nearest_centroid(centroids))


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow(log1p({name}) - {coord!r}D, 2)"
            for name, coord in zip(FEATURES, centroid)
        )
        for centroid in centroids
    ]
    candidates = [
        struct(expr(distance_expr).alias("distance"), lit(cluster_id).alias("number"))
        for cluster_id, distance_expr in enumerate(distance_exprs)
    ]
    return array_min(array(*candidates))["number"]
