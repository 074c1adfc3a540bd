"""Search, filter and summarize raw, unvalidated application spans."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct

from spanloom.conventions import TEST_LOAD_SERVICE
from spanloom.functions.times import MILLISECOND_NS
from spanloom.operators.skew import skew_aware_join
from spanloom.operators.time_range import filter_by_time_range

TraceIds = Collection[str] | DataFrame | None


@dataclass(frozen=True)
class SpanFilter:
    """Span filter criteria for a trace viewer. A field set to None matches every span."""

    service: str | None = None
    name: str | None = None
    tags: Mapping[str, str] | None = None

    def holds(
        self, service: str, name: str, span_attrs_col: str, resource_attrs_col: str
    ) -> Column:
        """Build a predicate requiring every condition to match the named columns; never null."""
        is_match = lit(True)
        for column, expected in ((service, self.service), (name, self.name)):
            if expected is not None:
                is_match &= col(column).eqNullSafe(expected)
        span_attrs = col(span_attrs_col)
        resource_attrs = col(resource_attrs_col)
        for key, value in (self.tags or {}).items():
            is_match &= span_attrs[key].eqNullSafe(value) | resource_attrs[
                key
            ].eqNullSafe(value)
        return is_match


def search_spans(
    spans: DataFrame,
    services: Collection[str],
    start: datetime,
    end: datetime,
    trace_ids: TraceIds = None,
    exclude: Collection[str] = (TEST_LOAD_SERVICE,),
) -> DataFrame:
    """Return spans from ``services`` that start within the given time range.

    ``exclude`` takes precedence over ``services``. ``trace_ids`` restricts the search to a short
    list of ids, or to a DataFrame of any size with a ``trace_id`` column. None matches all traces,
    while an empty list matches nothing.
    """
    included_services = [service for service in services if service not in exclude]
    matched_spans = filter_by_time_range(spans, "started_at", start, end).filter(
        col("service_name").isin(included_services)
    )
    if trace_ids is None:
        return matched_spans
    if isinstance(trace_ids, DataFrame):
        return skew_aware_join(
            matched_spans,
            trace_ids.select("trace_id").distinct(),
            ["trace_id"],
            "left_semi",
        )
    return matched_spans.filter(col("trace_id").isin(list(trace_ids)))


def match_spans(
    spans: DataFrame,
    service: str | None = None,
    name: str | None = None,
    tags: Mapping[str, str] | None = None,
    matches_only: bool = False,
) -> DataFrame:
    """Add an ``is_match`` flag for spans that satisfy all the given conditions.

    A tag can match either a span attribute or a resource attribute. Null values never match.
    """
    is_match = SpanFilter(service, name, tags).holds(
        "service_name", "span_name", "span_attributes", "resource_attributes"
    )
    flagged = spans.withColumn("is_match", is_match)
    return flagged.filter("is_match") if matches_only else flagged


def trace_summary(spans: DataFrame) -> DataFrame:
    """Return each trace's start time, the service of its earliest span and its max span duration.

    Ties on start time are broken by span id and then service name, ascending with nulls last.
    """
    earliest_span = F.min(
        struct(
            "started_at",
            isnull("span_id"),
            "span_id",
            isnull("service_name"),
            "service_name",
        )
    )
    return (
        spans.dropna(subset=["trace_id", "started_at"])
        .groupBy("trace_id")
        .agg(
            earliest_span["started_at"].alias("timestamp"),
            earliest_span["service_name"].alias("service_name"),
            (F.max("duration_ns") / MILLISECOND_NS).alias("duration_ms"),
        )
    )


def slowest_traces(
    spans: DataFrame,
    services: Collection[str],
    start: datetime,
    end: datetime,
    trace_ids: TraceIds = None,
    limit: int = 100,
) -> DataFrame:
    """Return the top ``limit`` traces by max span duration among :func:`search_spans` results."""
    matched_spans = search_spans(spans, services, start, end, trace_ids).filter(
        "duration_ns IS NOT NULL"
    )
    return (
        trace_summary(matched_spans)
        .orderBy(desc("duration_ms"), "trace_id")
        .limit(limit)
    )
