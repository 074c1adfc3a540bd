"""DuckDB SQL equivalents of :mod:`spanloom.plans.views`."""

from spanloom import conventions
from spanloom.plans import defaults
from spanloom.plans import shared_sql as shared

_IDENTITY_COLUMNS = f"""
    trace_id AS TraceId, span_id AS SpanId, parent_span_id AS ParentSpanId,
    '{conventions.DATABASE_SERVICE}' AS ServiceName, operation_name AS SpanName
"""

_NODE_COLUMNS = (
    'hostname AS Hostname, shard_num::VARCHAR AS Shard, hostname AS "Replica"'
)

NORMALIZE_SPANS = f"""
    SELECT {_IDENTITY_COLUMNS}, {shared.START_MS} AS "Timestamp", {shared.FINISH_MS} AS FinishTimestamp,
           finish_date AS FinishDate, {shared.DURATION_US} / 1000 AS Duration,
           attribute AS SpanAttributes, resources AS ResourceAttributes, {_NODE_COLUMNS}
    FROM {shared.LINKED_SPANS} LEFT JOIN topology USING (hostname)
"""

ROOT_QUERIES = f"SELECT * FROM {shared.ROOTS}"

QUERY_VIEWS = f"""
    SELECT shard_num::VARCHAR AS Shard, operation_name AS SpanName, count(*) AS span_count,
           count(*) FILTER (trace_id IN (
               SELECT TraceId FROM {shared.ROOTS}
               WHERE query_id = {shared.quoted(defaults.REPORT_QUERY_ID)}
           )) AS selected_count,
           max({shared.DURATION_US} / 1000) AS max_duration
    FROM span_log LEFT JOIN topology USING (hostname)
    GROUP BY shard_num, operation_name
"""

_COLUMNS_AFTER_TIMESTAMP = f"""
    {shared.DURATION_US} / 1000 AS Duration, attribute AS SpanAttributes,
    {shared.ATTRIBUTES_WITH_ADDRESS} AS ResourceAttributes, {_NODE_COLUMNS}
    FROM span_log LEFT JOIN topology USING (hostname)
"""

SPANS_UNLINKED = f"""
    SELECT {_IDENTITY_COLUMNS}, make_timestamp(start_time_us) AS "Timestamp", {_COLUMNS_AFTER_TIMESTAMP}
"""

SPANS_EPOCH_MILLIS = f"""
    SELECT {_IDENTITY_COLUMNS}, start_time_us / 1000 AS "Timestamp", {_COLUMNS_AFTER_TIMESTAMP}
"""

SPANS_EPOCH_SECONDS = f"""
    SELECT {_IDENTITY_COLUMNS}, start_time_us / 1000000 AS "Timestamp",
           {shared.DURATION_US} / 1000000 AS Duration, attribute AS SpanAttributes,
           CASE WHEN shard IS NULL THEN {shared.ATTRIBUTES_WITH_ADDRESS} ELSE map_concat(
               {shared.ATTRIBUTES_WITH_ADDRESS},
               MAP {{'{conventions.SERVER_SHARD}': shard, '{conventions.SERVER_REPLICA}': replica}}
           ) END AS ResourceAttributes
    FROM span_log LEFT JOIN topology USING (hostname)
"""

ATTACH_TOPOLOGY = """
    SELECT hostname, * EXCLUDE (hostname) FROM span_log LEFT JOIN topology USING (hostname)
"""

RECENT_FINISHED_QUERIES = f"""
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(event_time_microseconds)) AS event_time_microseconds
    ) FROM {shared.RECENT_END_EVENTS}
"""

LINK_QUERIES = (
    f"SELECT * EXCLUDE (addressed, event_us, resources) FROM {shared.LINKED_SPANS}"
)

LINK_QUERIES_PRECISE = f"""
    SELECT trace_id, span_id, span.hostname, start_time_us, span.query_id,
           make_timestamp(event_us) AS ended_at, initial_query_id, type AS end_type,
           coalesce(initial_query_id NOT IN ('', span.query_id), false) AS is_child
    FROM {shared.QUERY_SPANS} span
    ASOF LEFT JOIN (
        SELECT *, epoch_us(event_time_microseconds) AS event_us FROM {shared.RECENT_END_EVENTS}
        QUALIFY row_number() OVER (
            PARTITION BY hostname, query_id, event_us ORDER BY initial_query_id, type
        ) = 1
    ) ending
      ON span.hostname = ending.hostname AND span.query_id = ending.query_id
     AND start_time_us <= event_us
"""

FALSE_ROOT_QUERIES = f"""
    SELECT trace_id, span_id, span.hostname, span.query_id, ending.initial_query_id,
           if(event_date <= {shared.LOOK_BACK_CUTOFF}, 'look_back', 'whole_second') AS reason
    FROM {shared.LINKED_SPANS} span
    ASOF JOIN (
        SELECT *, epoch_us(event_time_microseconds) AS exact_us FROM query_log WHERE type > 1
        QUALIFY row_number() OVER (
            PARTITION BY hostname, query_id, exact_us ORDER BY initial_query_id, event_date
        ) = 1
    ) ending
      ON span.hostname = ending.hostname AND span.query_id = ending.query_id
     AND start_time_us <= exact_us
    WHERE resources['{conventions.INITIAL_QUERY_ID}'] IS NULL
      AND ending.initial_query_id NOT IN ('', span.query_id)
"""

UNIFY_SPANS = f"SELECT * EXCLUDE (failed) FROM {shared.UNIFIED_SPANS}"
