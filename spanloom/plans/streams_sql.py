"""DuckDB SQL equivalents of :mod:`spanloom.plans.streams` after all input is processed."""

from spanloom.plans import dashboard_sql
from spanloom.plans import shared_sql as shared

STREAM_SPAN_LOG = f"""
    SELECT strftime(finish_date, '%Y%m')::INTEGER AS finish_month, hostname,
           count(*) AS span_count, count(DISTINCT trace_id) AS trace_count,
           sum(cardinality(attribute))::BIGINT AS attribute_count,
           sum({shared.DURATION_US})::BIGINT AS total_duration_us
    FROM span_log GROUP BY ALL
"""

STREAM_SPAN_RATE = dashboard_sql.SPAN_RATE

STREAM_APP_SPAN_UPSERT = f"""
    SELECT trace_id, span_id, parent_span_id, service_name, span_name, started_at, duration_ns,
           ended_at, ended_at::DATE AS finish_date, status_code
    FROM {shared.VALID_APP_SPANS}
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, span_id
        ORDER BY duration_ns DESC, status_code DESC, started_at DESC, service_name DESC,
                 span_name DESC, parent_span_id DESC
    ) = 1
"""

STREAM_LINK_QUERIES = f"""
    SELECT DISTINCT trace_id, span_id, hostname, query_id, start_time_us,
           make_timestamp(event_us) AS event_time, initial_query_id
    FROM {shared.LINKED_SPANS} WHERE operation_name = 'query'
"""

STREAM_TRACE_BURSTS = """
    WITH gaps AS (
        SELECT *, start_time_us - lag(start_time_us) OVER (
            PARTITION BY trace_id ORDER BY start_time_us
        ) AS gap_us
        FROM span_log
    ),
    numbered AS (
        SELECT *, count(*) FILTER (gap_us > 30000000) OVER (
            PARTITION BY trace_id ORDER BY start_time_us
        ) AS burst
        FROM gaps
    )
    SELECT trace_id, min(start_time_us) AS first_start_us, max(start_time_us) AS last_start_us,
           max(finish_time_us) AS last_finish_us, count(*) AS span_count,
           count(*) FILTER (operation_name = 'query') AS query_count
    FROM numbered GROUP BY trace_id, burst
"""

STREAM_USERS_BY_LAST_SESSION = f"SELECT * FROM {shared.LATEST_SESSIONS}"
