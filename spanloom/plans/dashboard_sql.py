"""DuckDB SQL that computes the expected results of :mod:`spanloom.plans.dashboard`."""

from spanloom import conventions
from spanloom.plans import defaults, structure_sql
from spanloom.plans import shared_sql as shared

_QUERY_ID_LITERAL = shared.quoted(defaults.QUERY_ID)

TRACE_IDS_OF_QUERY = f"""
    SELECT DISTINCT trace_id AS TraceId FROM {shared.LINKED_SPANS}
    WHERE resources['{conventions.QUERY_ID}'] = {_QUERY_ID_LITERAL}
       OR resources['{conventions.INITIAL_QUERY_ID}'] = {_QUERY_ID_LITERAL}
"""

TRACE_VIEW_ROWS = f"""
    SELECT trace_id AS traceID, span_id AS spanID, parent_span_id AS parentSpanID,
           '{conventions.DATABASE_SERVICE}' AS serviceName, operation_name AS operationName,
           {shared.START_MS} AS startTime, {shared.DURATION_US} / 1000 AS duration,
           [MAP {{'key': tag.key, 'value': tag.value}}
            FOR tag IN list_sort(map_entries(attribute))] AS tags,
           resources AS serviceTags
    FROM {shared.LINKED_SPANS}
"""

SPANS_OF_QUERY = f"{TRACE_VIEW_ROWS} WHERE trace_id IN ({TRACE_IDS_OF_QUERY})"

TRACE_DETAIL = f"""
    {SPANS_OF_QUERY} ORDER BY startTime, traceID, spanID, duration, parentSpanID LIMIT 1000
"""

_TAG_PREDICATES = " AND ".join(
    f"""(list_contains(tags, MAP {{'key': '{key}', 'value': '{value}'}})
         OR serviceTags['{key}'] IS NOT DISTINCT FROM '{value}')"""
    for key, value in defaults.PANEL_TAGS.items()
)

FILTER_TRACE_DETAIL = f"""
    WITH flagged AS MATERIALIZED (
        SELECT spans.*,
               operationName = '{conventions.REMOTE_CALL_OPERATION}' AND {_TAG_PREDICATES} AS is_match,
               span_id IS NOT NULL AS is_critical
        FROM ({SPANS_OF_QUERY}) spans LEFT JOIN ({structure_sql.CRITICAL_PATH})
          ON trace_id = traceID AND span_id = spanID
    )
    SELECT 'matches' AS selection, * FROM flagged WHERE is_match
    UNION ALL SELECT 'critical', * FROM flagged WHERE is_critical
    UNION ALL SELECT 'both', * FROM flagged WHERE is_match AND is_critical
"""

QUERY_BOUNDS = f"""
    SELECT min("Start") AS trace_start, max("End") + INTERVAL 1 SECOND AS trace_end
    FROM {shared.ROOTS} WHERE query_id = {_QUERY_ID_LITERAL}
"""

SPANS_WITHIN_QUERY_BOUNDS = f"""
    SELECT trace_id, span_id, operation_name, {shared.START_MS} AS start_time, finish_date,
           trace_start, trace_end
    FROM span_log JOIN ({QUERY_BOUNDS}) ON finish_date = trace_end::DATE
    WHERE trace_id IN ({TRACE_IDS_OF_QUERY}) AND start_time BETWEEN trace_start AND trace_end
"""

SPAN_RATE = """
    SELECT start_time_us // 5000000 * 5000 AS t, count(*) AS span_count FROM span_log GROUP BY t
"""

SPAN_RATE_SERIES = f"""
    SELECT start_time_us // 5000000 * 5000 AS t, count(*) AS span_count
    FROM span_log WHERE {shared.STARTS_IN_RANGE} GROUP BY t ORDER BY t
"""

LIST_SPANS = f"""
    SELECT trace_id AS TraceId, span_id AS SpanId, parent_span_id AS ParentSpanId,
           operation_name AS SpanName, {shared.START_MS} AS "Timestamp",
           {shared.DURATION_US} / 1000 AS Duration, hostname AS Hostname
    FROM span_log WHERE {shared.STARTS_IN_RANGE}
    ORDER BY "Timestamp", TraceId, SpanId, Duration, ParentSpanId, SpanName, Hostname LIMIT 100
"""

TRACED_QUERIES = f"""
    SELECT "Replica" AS hostname, "query" AS "sql", query_id, "Start", "End" FROM {shared.ROOTS}
    WHERE epoch_us("Start") BETWEEN {shared.RANGE_START_US} AND {shared.NOW_US}
    ORDER BY "Start" DESC, query_id
"""

TRACED_QUERY = f"""
    SELECT query_id, "query", "Start", "End" FROM {shared.ROOTS}
    WHERE query_id = {_QUERY_ID_LITERAL} ORDER BY "query"
"""

QUERY_IDS = f"SELECT query_id FROM {shared.ROOTS}"

DASHBOARD_SNAPSHOT = " UNION ALL ".join(
    f"""SELECT '{panel}' AS panel, count(*) AS row_count,
               min({time_ms}) AS first_ms, max({time_ms}) AS last_ms FROM ({panel_sql})"""
    for panel, time_ms, panel_sql in [
        ("span_rate_series", "t", SPAN_RATE_SERIES),
        ("traced_queries", 'epoch_ms("Start")', TRACED_QUERIES),
        ("traced_query", 'epoch_ms("Start")', TRACED_QUERY),
        ("trace_detail", "epoch_ms(startTime)", TRACE_DETAIL),
        ("query_ids", "NULL::BIGINT", QUERY_IDS),
    ]
)

_ROW_FILTER_BY_STAGE = {
    "loaded": "WHERE finish_date < DATE '2025-02-26'",
    "streamed": "",
    "compacted": """QUALIFY row_number() OVER (
        PARTITION BY trace_id, span_id, parent_span_id, operation_name, start_time_us,
                     finish_time_us, finish_date, list_sort(map_entries(attribute)), hostname
    ) = 1""",
}

LIVE_DASHBOARD = " UNION ALL ".join(
    shared.with_table_filters(
        f"""SELECT '{stage}' AS stage, *, (SELECT count(*) FROM span_log) AS stored_spans,
                   CASE WHEN panel = 'span_rate_series' THEN (
                       SELECT count(*) FROM span_log WHERE {shared.STARTS_IN_RANGE}
                   ) END AS charted_spans
            FROM ({DASHBOARD_SNAPSHOT})""",
        span_log=row_filter,
    )
    for stage, row_filter in _ROW_FILTER_BY_STAGE.items()
)

QUERY_TRACE_SIZES = f"""
    SELECT query_id, count(*) AS trace_count, sum(spans)::BIGINT AS span_count,
           min(first_us) AS first_start_us, max(last_us) AS last_finish_us,
           sum(spans) > 1000 AS over_limit
    FROM {shared.TRACE_QUERY_IDS} JOIN (
        SELECT trace_id, count(*) AS spans, min(start_time_us) AS first_us,
               max(finish_time_us) AS last_us
        FROM span_log GROUP BY trace_id
    ) USING (trace_id)
    GROUP BY query_id
"""

SLOW_QUERY_TRACE_DETAILS = f"""
    WITH slowest AS (
        SELECT query_id, max({shared.DURATION_US}) AS query_duration_us,
               list(DISTINCT trace_id) AS traces
        FROM {shared.QUERY_SPANS} WHERE query_id <> ''
        GROUP BY query_id ORDER BY query_duration_us DESC, query_id LIMIT 100
    )
    SELECT query_id,
           row_number() OVER (
               PARTITION BY query_id
               ORDER BY start_time_us, trace_id, span_id, finish_time_us, operation_name, hostname
           )::INTEGER AS span_rank,
           query_duration_us, trace_id, span_id, operation_name, hostname, start_time_us,
           {shared.DURATION_US} AS duration_us
    FROM (SELECT query_id, query_duration_us, unnest(traces) AS trace_id FROM slowest)
    JOIN span_log USING (trace_id)
    QUALIFY span_rank <= 1000
"""
