"""Look up the traces and spans associated with a query id."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from spanloom.conventions import INITIAL_QUERY_ID, QUERY_ID
from spanloom.functions.maps import as_tags
from spanloom.functions.spans import duration_us, is_child_query, is_query, own_query_id
from spanloom.functions.times import millisecond_timestamp, utc_date
from spanloom.operators.linking import (
    join_end_event,
    get_query_spans,
    get_recent_finished_queries,
)
from spanloom.operators.search import SpanFilter
from spanloom.operators.skew import (
    IN_LIST_LIMIT,
    broadcast_if_small,
    top_n_per_group,
    materialize,
    skew_aware_join,
    filter_by_keys,
)
from spanloom.operators.span_views import normalize_spans, root_index
from spanloom.operators.traces import compute_trace_bounds
from spanloom.operators.trees import critical_path

VIEWER_SPAN_LIMIT = 1000

_VIEWER_ORDER = ["Timestamp", "TraceId", "SpanId", "Duration", "ParentSpanId"]


def trace_ids_of_query(spans: DataFrame, query_id: str) -> DataFrame:
    """Return the distinct trace ids of spans whose own or initial query id is ``query_id``."""
    _validate_query_id(query_id)
    resource_attrs = col("ResourceAttributes")
    matches_query = (resource_attrs[QUERY_ID] == query_id) | (
        resource_attrs[INITIAL_QUERY_ID] == query_id
    )
    return spans.filter(matches_query).select("TraceId").distinct()


def spans_of_query(spans: DataFrame, query_id: str) -> DataFrame:
    """Return all spans of every trace that references ``query_id``."""
    matched_spans = skew_aware_join(
        spans, trace_ids_of_query(spans, query_id), ["TraceId"], "left_semi"
    )
    return matched_spans.select(spans.columns)


def trace_view_rows(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Project spans to the trace viewer schema, followed by ``extra_cols``."""
    return spans.select(
        col("TraceId").alias("traceID"),
        col("SpanId").alias("spanID"),
        col("ParentSpanId").alias("parentSpanID"),
        col("ServiceName").alias("serviceName"),
        col("SpanName").alias("operationName"),
        col("Timestamp").alias("startTime"),
        col("Duration").alias("duration"),
        as_tags("SpanAttributes").alias("tags"),
        col("ResourceAttributes").alias("serviceTags"),
        *extra_cols,
    )


def get_earliest_viewer_rows(
    spans: DataFrame, limit: int = VIEWER_SPAN_LIMIT
) -> DataFrame:
    """Return the earliest ``limit`` spans, sorted and in the trace viewer schema."""
    return trace_view_rows(spans.orderBy(*_VIEWER_ORDER).limit(limit))


def trace_detail(
    spans: DataFrame, query_id: str, limit: int = VIEWER_SPAN_LIMIT
) -> DataFrame:
    """Return the earliest ``limit`` spans across the query's traces, in the trace viewer schema."""
    return get_earliest_viewer_rows(spans_of_query(spans, query_id), limit)


def query_bounds(roots: DataFrame, query_id: str) -> DataFrame:
    """Return one row with the query's earliest start and its latest end plus one second.

    Both values are null if ``query_id`` is not found.
    """
    return roots.filter(col("query_id") == query_id).agg(
        F.min("Start").alias("trace_start"),
        (F.max("End") + expr("INTERVAL 1 SECOND")).alias("trace_end"),
    )


def get_query_roots(
    log: DataFrame, query_log: DataFrame, query_id: str, now: datetime | None = None
) -> DataFrame:
    """Build the root index for a single query id.

    Spans only link to events with the same query id, so both logs can be filtered first.
    """
    query_spans = log.filter(is_query() & (own_query_id() == query_id))
    return root_index(query_spans, query_log.filter(col("query_id") == query_id), now)


def build_query_references(log: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the span columns needed for lookups, with one row per referenced query id.

    ``named_id`` is either the span's own query id or its declared initial query id. A query span
    without an id uses the empty string, so it can be linked like any other.
    """
    spans = log.select(
        "trace_id",
        "hostname",
        "start_time_us",
        own_query_id().alias("query_id"),
        col("attribute")[INITIAL_QUERY_ID].alias("declared_id"),
        is_query().alias("is_query"),
        *extra_cols,
    )
    ids_expr = "array(if(is_query OR query_id <> '', query_id, NULL), declared_id)"
    return spans.selectExpr(f"explode({ids_expr}) AS named_id", "*").filter(
        "named_id IS NOT NULL"
    )


class QueryLookup:
    """Look up a single query id directly in the logs, without building the span view.

    One scan finds candidate spans: those that reference the id, or whose own query id has an end
    event that does. Only the candidates are linked to determine which traces match. The traces are
    then fetched by id, and only the returned spans are linked. If given, precomputed ``references``
    from :func:`build_query_references` replace the log in the first scan.

    Up to ``in_list_limit`` ids are pushed down to the scans as an IN list, and up to that many rows
    are held in memory, so a lookup writes nothing and shuffles neither log. Above the limit, it
    falls back to joins.
    """

    def __init__(
        self,
        log: DataFrame,
        query_log: DataFrame,
        query_id: str,
        now: datetime | None = None,
        in_list_limit: int = IN_LIST_LIMIT,
        references: DataFrame | None = None,
    ):
        _validate_query_id(query_id)
        self._log = log
        self._query_id = query_id
        self._now = now
        self._list_limit = in_list_limit
        self._endings = get_recent_finished_queries(query_log, now)
        references = build_query_references(log) if references is None else references
        self._trace_ids = self._find_traces(references)

    def trace_ids(self) -> DataFrame:
        """Return the query's trace ids, equivalent to :func:`trace_ids_of_query`."""
        return self._trace_ids.toDF("TraceId")

    def logged_spans(self) -> DataFrame:
        """Return the raw span log rows for the query's traces."""
        return filter_by_keys(self._log, self._trace_ids, "trace_id", self._list_limit)

    def spans(self) -> DataFrame:
        """Return the normalized spans, equivalent to :func:`spans_of_query`."""
        return self._normalize(self.logged_spans())

    def detail(self, limit: int = VIEWER_SPAN_LIMIT) -> DataFrame:
        """Return the earliest trace viewer rows, equivalent to :func:`trace_detail`."""
        start_time = millisecond_timestamp("start_time_us")
        sort_cols = [start_time, "trace_id", "span_id", duration_us(), "parent_span_id"]
        earliest_spans = materialize(
            self.logged_spans().orderBy(*sort_cols).limit(limit), self._list_limit
        )
        return get_earliest_viewer_rows(self._normalize(earliest_spans), limit)

    def filtered(
        self,
        span_filter: SpanFilter = SpanFilter(),
        matches_only: bool = False,
        critical_only: bool = False,
    ) -> DataFrame:
        """Return :meth:`spans` with ``is_match`` and ``is_critical`` flags.

        ``matches_only`` and ``critical_only`` filter on the corresponding flag. The critical path
        is computed on the complete traces, before filtering.
        """
        raw_spans = materialize(self.logged_spans(), self._list_limit)
        join_keys = ["TraceId", "SpanId"]
        critical_spans = (
            critical_path(raw_spans)
            .select("trace_id", "span_id", lit(True))
            .toDF(*join_keys, "on")
        )
        spans = self._normalize(raw_spans)
        is_match = span_filter.holds(
            "ServiceName", "SpanName", "SpanAttributes", "ResourceAttributes"
        )
        flagged = skew_aware_join(spans, critical_spans, join_keys, "left").select(
            *spans.columns,
            is_match.alias("is_match"),
            col("on").isNotNull().alias("is_critical"),
        )
        flagged = flagged.filter("is_match") if matches_only else flagged
        return flagged.filter("is_critical") if critical_only else flagged

    def spans_within_bounds(self, same_finish_date: bool = True) -> DataFrame:
        """Return the raw spans of the query's traces that start within its :func:`query_bounds`.

        ``same_finish_date`` also requires spans to finish on the UTC date of the upper bound.
        """
        roots = get_query_roots(
            self.logged_spans(), self._endings, self._query_id, self._now
        )
        bounds = query_bounds(roots, self._query_id)
        spans_in_range = (
            self.logged_spans()
            .withColumn(
                "bounds", bounds.select(struct("trace_start", "trace_end")).scalar()
            )
            .withColumn("start_time", millisecond_timestamp("start_time_us"))
            .select(*self._log.columns, "start_time", "bounds.*")
            .filter("start_time BETWEEN trace_start AND trace_end")
        )
        if same_finish_date:
            return spans_in_range.filter(
                col("finish_date") == utc_date(unix_micros("trace_end"))
            )
        return spans_in_range

    def _find_traces(self, references: DataFrame) -> DataFrame:
        target_id = self._query_id
        child_events = self._endings.filter(col("initial_query_id") == target_id)
        candidates = filter_by_keys(
            references,
            child_events.selectExpr("query_id AS named_id"),
            "named_id",
            self._list_limit,
            besides=col("named_id") == target_id,
        )
        matches_own_id = col("query_id") == target_id
        matches_declared_id = col("declared_id") == target_id
        # A linked end event can only override the initial query id declared by a query span.
        candidates = candidates.withColumn(
            "is_sure", matches_own_id | (matches_declared_id & ~col("is_query"))
        )
        candidates = materialize(
            candidates.filter("is_sure OR is_query"), self._list_limit
        )

        matched_trace_ids = candidates.filter("is_sure").select("trace_id")
        unresolved_spans = candidates.filter("NOT is_sure <=> true")
        if not unresolved_spans.isEmpty():
            matches_linked_id = when(
                is_child_query(), col("initial_query_id") == target_id
            )
            linked_spans = join_end_event(
                unresolved_spans, self._endings_of(unresolved_spans)
            )
            confirmed_spans = linked_spans.filter(
                matches_linked_id.otherwise(matches_declared_id)
            )
            matched_trace_ids = matched_trace_ids.union(
                confirmed_spans.select("trace_id")
            )
        return materialize(matched_trace_ids.distinct(), self._list_limit)

    def _endings_of(self, queries: DataFrame) -> DataFrame:
        return filter_by_keys(self._endings, queries, "query_id", self._list_limit)

    def _normalize(self, spans: DataFrame) -> DataFrame:
        return normalize_spans(
            spans, self._endings_of(get_query_spans(spans)), now=self._now
        )


def extract_trace_query_ids(log: DataFrame) -> DataFrame:
    """Return a (trace id, query id) row for each non-empty own or initial id in span attributes."""
    query_ids = array(col("attribute")[QUERY_ID], col("attribute")[INITIAL_QUERY_ID])
    return log.select("trace_id", explode(query_ids).alias("query_id")).filter(
        "query_id <> ''"
    )


def query_trace_sizes(log: DataFrame, limit: int = VIEWER_SPAN_LIMIT) -> DataFrame:
    """Compute the trace count, span count and time bounds for each query id.

    ``over_limit`` flags queries whose spans a trace viewer would truncate.
    """
    return (
        skew_aware_join(
            extract_trace_query_ids(log).distinct(),
            compute_trace_bounds(log),
            ["trace_id"],
        )
        .groupBy("query_id")
        .agg(
            count("*").alias("trace_count"),
            F.sum("span_count").alias("span_count"),
            F.min("first_start_us").alias("first_start_us"),
            F.max("last_finish_us").alias("last_finish_us"),
        )
        .withColumn("over_limit", col("span_count") > limit)
    )


def slow_query_trace_details(
    log: DataFrame, query_count: int = 100, limit: int = VIEWER_SPAN_LIMIT
) -> DataFrame:
    """Return the earliest ``limit`` trace spans for each of the ``query_count`` slowest query ids.

    Each trace is truncated to its earliest spans before the join to query ids, so a large trace
    shared by many slow queries is not duplicated in full for each one.
    """
    queries = get_query_spans(log).filter("query_id <> ''")
    slowest_queries = (
        queries.groupBy("query_id")
        .agg(F.max(duration_us()).alias("query_duration_us"))
        .orderBy(desc("query_duration_us"), "query_id")
        .limit(query_count)
    )
    # ``query_count`` bounds the ids but not their traces, so check that size before broadcasting.
    slow_query_traces = broadcast_if_small(
        queries.select("query_id", "trace_id")
        .join(broadcast(slowest_queries), "query_id")
        .distinct()
    )

    columns = [
        "trace_id",
        "span_id",
        "operation_name",
        "hostname",
        "start_time_us",
        "duration_us",
    ]
    sort_cols = [
        "start_time_us",
        "trace_id",
        "span_id",
        "duration_us",
        "operation_name",
        "hostname",
    ]
    spans = log.withColumn("duration_us", duration_us()).select(columns)
    earliest_spans = top_n_per_group(
        skew_aware_join(spans, slow_query_traces, ["trace_id"], "left_semi"),
        ["trace_id"],
        sort_cols,
        limit,
    )
    spans_by_query = skew_aware_join(
        earliest_spans.select(columns), slow_query_traces, ["trace_id"]
    )
    return top_n_per_group(
        spans_by_query, ["query_id"], sort_cols, limit, "span_rank"
    ).select("query_id", "span_rank", "query_duration_us", *columns)


def _validate_query_id(query_id: str) -> None:
    if not query_id:
        raise ValueError(
            "the query id must not be empty: spans without an id would all match it"
        )
