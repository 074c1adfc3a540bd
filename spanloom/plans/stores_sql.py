"""DuckDB SQL that computes the expected results of :mod:`spanloom.plans.stores`."""

from spanloom.conventions import ROOTS_VIEW, SPANS_VIEW
from spanloom.plans import shared_sql as shared

SETUP_TRACE_STORE = f"""
    SELECT 'span_log' AS relation, count(*) AS row_count FROM span_log
    UNION ALL SELECT '{SPANS_VIEW}', count(*) FROM span_log
    UNION ALL SELECT '{ROOTS_VIEW}', count(*) FROM {shared.ROOTS}
    UNION ALL SELECT 'sessions', count(*) FROM user_sessions
    UNION ALL SELECT 'sample_query', count(*) FROM {shared.LATEST_SESSIONS} WHERE is_match
"""

_DAILY_ACTIVITY = f"""
    SELECT day, coalesce(COLUMNS(* EXCLUDE day), 0)
    FROM (
        SELECT {shared.START_MS}::DATE AS day, count(*) AS span_count,
               count(DISTINCT shard_num) AS shard_count
        FROM span_log LEFT JOIN topology USING (hostname) GROUP BY day
    )
    FULL JOIN (
        SELECT "Start"::DATE AS day, count(*) AS root_count FROM {shared.ROOTS} GROUP BY day
    ) USING (day)
    FULL JOIN (
        SELECT make_timestamp(epoch_us(created_at))::DATE AS day, count(*) AS session_count,
               sum(clicks)::BIGINT AS total_clicks
        FROM user_sessions GROUP BY day
    ) USING (day)
"""

_SETUP_FILTERS = {
    "span_log": "WHERE finish_date < DATE '2025-03-05'",
    "query_log": "WHERE event_date < DATE '2025-03-05'",
    "user_sessions": "WHERE make_timestamp(epoch_us(created_at)) < TIMESTAMP '2025-03-05'",
}
_FILTERS_BY_STAGE = {
    "setup": _SETUP_FILTERS,
    "spans": {**_SETUP_FILTERS, "span_log": ""},
    "all": dict.fromkeys(_SETUP_FILTERS, ""),
}

QUERY_TRACE_STORE = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, * FROM {shared.with_table_filters(_DAILY_ACTIVITY, **filters)}"
    for stage, filters in _FILTERS_BY_STAGE.items()
)

STORE_SPAN_LOG = """
    SELECT finish_date, hostname, strftime(finish_date, '%Y%m')::INTEGER AS finish_month,
           count(*) AS span_count, count(DISTINCT trace_id) AS trace_count,
           sum(cardinality(attribute))::BIGINT AS attribute_count,
           min(start_time_us) AS first_start_us, max(finish_time_us) AS last_finish_us,
           max(span_id) AS max_span_id
    FROM span_log GROUP BY finish_date, hostname
"""

COMPACT_SPAN_LOG = f"""
    SELECT finish_date, hostname, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
           sum({shared.DURATION_US})::BIGINT AS total_duration_us
    FROM (
        SELECT * EXCLUDE (attribute), list_sort(map_entries(attribute)), count(*) AS copies
        FROM span_log GROUP BY ALL
    )
    GROUP BY finish_date, hostname
"""

UNION_NODE_LOGS = (
    "SELECT span_log.*, shard_num FROM span_log JOIN topology USING (hostname)"
)

UNION_REPLICAS = "SELECT * FROM span_log"

INGEST_APP_SPANS = f"""
    SELECT trace_id AS TraceId, span_id AS SpanId, parent_span_id AS ParentSpanId,
           service_name AS ServiceName, span_name AS SpanName, started_at AS "Timestamp",
           duration_ns AS Duration, started_at AS "Start", ended_at AS "End",
           ended_at::DATE AS finish_date, span_attributes AS SpanAttributes,
           resource_attributes AS ResourceAttributes, status_code AS StatusCode,
           status_message AS StatusMessage
    FROM {shared.VALID_APP_SPANS}
"""

MERGE_TRACE_BOUNDS = """
    SELECT trace_id, min(start_time_us) AS first_start_us, max(finish_time_us) AS last_finish_us,
           count(*) AS span_count, min(number) AS first_load, max(number) AS last_load
    FROM (
        SELECT *, CASE WHEN finish_date < DATE '2025-02-25' THEN 1
                       WHEN finish_date < DATE '2025-03-01' THEN 2 ELSE 3 END AS number
        FROM span_log
    )
    GROUP BY trace_id
"""

MERGE_ROOT_INDEX = f"SELECT * FROM {shared.ROOTS}"
