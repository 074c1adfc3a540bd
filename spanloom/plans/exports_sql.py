"""DuckDB SQL that computes the expected results of :mod:`spanloom.plans.exports`."""

from spanloom.conventions import EXPORTED_SERVICE, THREAD_NUM
from spanloom.plans import shared_sql as shared


def _to_padded_hex(span_id: str) -> str:
    return f"lpad(lower(hex({span_id}::UBIGINT)), 16, '0')"


def _to_trimmed_hex(span_id: str) -> str:
    return f"regexp_replace({_to_padded_hex(span_id)}, '^(00){{0,7}}', '')"


_RECORD = f"""
    replace(trace_id, '-', '') AS traceId,
    if(parent_span_id = 0, '', {_to_trimmed_hex("parent_span_id")}) AS parentId,
    {_to_trimmed_hex("span_id")} AS id, operation_name AS "name", start_time_us AS "timestamp",
    {shared.DURATION_US} AS duration, {{'serviceName': '{EXPORTED_SERVICE}'}} AS localEndpoint,
    coalesce(attribute['{THREAD_NUM}'], '') AS thread_num
"""

EXPORT_SPANS = f"SELECT {_RECORD} FROM span_log"

EXPORT_SPANS_WITH_NODES = f"""
    SELECT {_RECORD}, hostname, shard_num, replica_num
    FROM span_log LEFT JOIN topology USING (hostname)
"""

EXPORT_TRACE_BATCHES = f"""
    SELECT replace(trace_id, '-', '') AS traceId, ((place + 999) // 1000)::INTEGER AS batch_num,
           count(*)::INTEGER AS span_count,
           arg_min(id, place) AS first_id, arg_max(id, place) AS last_id,
           min(start_time_us) AS first_start_us, max(start_time_us) AS last_start_us
    FROM (
        SELECT *, {_to_padded_hex("span_id")} AS id,
               row_number() OVER (PARTITION BY trace_id ORDER BY start_time_us, span_id) AS place
        FROM span_log
    )
    GROUP BY ALL
"""
