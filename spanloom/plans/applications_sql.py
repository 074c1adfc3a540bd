"""DuckDB reference queries for :mod:`spanloom.plans.applications`."""

import string

from spanloom import conventions
from spanloom.plans import defaults
from spanloom.plans import shared_sql as shared

_SEARCHED_SPANS = f"""(
    SELECT * FROM app_spans
    WHERE epoch_us(started_at) BETWEEN {shared.RANGE_START_US} AND {shared.NOW_US}
      AND service_name IN ({", ".join(map(shared.quoted, defaults.SERVICES))})
      AND service_name <> '{conventions.TEST_LOAD_SERVICE}'
)"""

_SEARCH_RESULT_COLUMNS = """
    trace_id, span_id, service_name, span_name,
    make_timestamp(epoch_us(started_at)) AS started_at, duration_ns
"""

_LOWERCASE_IDS = ", ".join(
    f"translate({name}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS {name}"
    for name in ("trace_id", "span_id", "parent_span_id")
)

_PARSED_HEADERS = """(
    SELECT request_id, client_name, traceparent, fields[1] AS version,
           try_cast(fields[2] AS UUID)::VARCHAR AS trace_id,
           ('0x' || fields[3])::UBIGINT::DECIMAL(20, 0) AS parent_span_id,
           ('0x' || fields[4])::INTEGER % 2 = 1 AS sampled
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(traceparent, '[0-9a-f]{2}-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}')
             AND split_part(traceparent, '-', 1) <> 'ff'
             AND trim(split_part(traceparent, '-', 2), '0') <> ''
             AND trim(split_part(traceparent, '-', 3), '0') <> ''
            THEN string_split(traceparent, '-') END AS fields
        FROM client_requests
    )
)"""


def _build_trace_summary_sql(spans: str) -> str:
    return f"""
        SELECT trace_id, make_timestamp(epoch_us(started_at)) AS "timestamp", service_name,
               max(duration_ns) OVER (PARTITION BY trace_id) / 1000000 AS duration_ms
        FROM {spans} WHERE trace_id IS NOT NULL AND started_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY trace_id ORDER BY started_at, span_id NULLS LAST, service_name NULLS LAST
        ) = 1
    """


SEARCH_SPANS = f"""
    SELECT 'all' AS search_name, {_SEARCH_RESULT_COLUMNS} FROM {_SEARCHED_SPANS}
    UNION ALL
    SELECT 'listed', {_SEARCH_RESULT_COLUMNS} FROM {_SEARCHED_SPANS}
    WHERE trace_id IN (SELECT trace_id FROM app_spans WHERE status_code = 2)
"""

TRACE_SUMMARY = _build_trace_summary_sql("app_spans")

SLOWEST_TRACES = f"""
    {_build_trace_summary_sql(f"(SELECT * FROM {_SEARCHED_SPANS} WHERE duration_ns IS NOT NULL)")}
    ORDER BY duration_ms DESC, trace_id LIMIT 100
"""

_HAS_TAGS = " AND ".join(
    f"'{value}' IN (span_attributes['{key}'], resource_attributes['{key}'])"
    for key, value in defaults.MATCH_TAGS.items()
)

MATCH_SPANS = f"""
    SELECT trace_id, span_id, service_name, span_name,
           coalesce(service_name = '{defaults.MATCH_SERVICE}'
                    AND span_name = '{defaults.MATCH_NAME}' AND {_HAS_TAGS}, false) AS is_match
    FROM app_spans
"""

TAIL_SAMPLE_TRACES = f"""
    SELECT *, if(reason = 'sampled', 10, 1) AS weight
    FROM (
        SELECT trace_id,
               CASE WHEN bool_or(status_code = 2) THEN 'failed'
                    WHEN bool_or(duration_ns >= 1000000000) THEN 'slow'
                    WHEN {shared.SAMPLING_HASH_FRACTION} < 0.1 THEN 'sampled' END AS reason,
               count(*) AS span_count
        FROM app_spans WHERE trace_id IS NOT NULL GROUP BY trace_id
    )
    WHERE reason IS NOT NULL
"""

SERVICE_DEPENDENCIES = f"""
    WITH spans AS {shared.UNIFIED_SPANS}
    SELECT parent.service_name AS parent_service, child.service_name AS child_service,
           count(DISTINCT (child.trace_id, child.span_id)) AS call_count,
           count(DISTINCT (child.trace_id, child.span_id)) FILTER (child.failed) AS failed_count,
           count(DISTINCT child.trace_id) AS trace_count
    FROM spans child JOIN spans parent
      ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE child.parent_span_id <> 0 AND parent.service_name <> child.service_name
    GROUP BY ALL
"""

SERVICE_REACH = f"""
    WITH RECURSIVE spans AS (
        SELECT DISTINCT {_LOWERCASE_IDS}, service_name FROM app_spans
        WHERE trace_id <> '' AND span_id <> '' AND service_name <> ''
    ),
    walks AS (
        SELECT trace_id, span_id, service_name AS upstream, service_name AS downstream,
               []::VARCHAR[] AS passed
        FROM spans
        UNION
        SELECT spans.trace_id, spans.span_id, upstream, service_name,
               list_append(passed, walks.span_id)
        FROM walks JOIN spans
          ON spans.trace_id = walks.trace_id AND spans.parent_span_id = walks.span_id
        WHERE NOT list_contains(passed, walks.span_id)
    )
    SELECT upstream AS upstream_service, downstream AS downstream_service,
           min(len(passed))::INTEGER AS min_steps, count(DISTINCT trace_id) AS trace_count
    FROM walks WHERE upstream <> downstream GROUP BY ALL
"""

ERROR_ORIGINS = f"""
    WITH failed AS (
        SELECT {_LOWERCASE_IDS}, service_name FROM app_spans
        WHERE status_code = 2 AND (trace_id || span_id || service_name) IS NOT NULL
    )
    SELECT service_name, count(*) AS failed_spans, count(*) FILTER (is_origin) AS origin_spans,
           count(DISTINCT trace_id) FILTER (is_origin) AS origin_traces
    FROM (
        SELECT DISTINCT trace_id, span_id, service_name, NOT EXISTS (
            SELECT 1 FROM failed child
            WHERE child.trace_id = span.trace_id AND child.parent_span_id = span.span_id
              AND child.parent_span_id <> '' AND child.span_id <> span.span_id
        ) AS is_origin
        FROM failed span
    )
    GROUP BY service_name
"""

SERVICE_HEALTH_SERIES = f"""
    SELECT service_name,
           coalesce(resource_attributes['{conventions.SERVICE_VERSION}'], '') AS version,
           date_trunc('hour', make_timestamp(epoch_us(started_at))) AS hour_start,
           count(*) AS span_count, count(*) FILTER (status_code = 2) AS failed_count,
           avg(ns) / 1000000 AS mean_ms, {shared.percentile("ns", 95)} / 1000000 AS p95_ms
    FROM (SELECT *, CASE WHEN duration_ns >= 0 THEN duration_ns END AS ns FROM app_spans)
    WHERE service_name <> '{conventions.TEST_LOAD_SERVICE}' AND started_at IS NOT NULL
    GROUP BY ALL
"""

LATENCY_ANOMALIES = f"""
    WITH spans AS (
        SELECT trace_id, span_id, service_name, span_name, duration_ns
        FROM app_spans WHERE duration_ns >= 0
    ),
    medians AS (
        SELECT service_name, span_name, {shared.percentile("duration_ns", 50)} AS median_ns
        FROM spans GROUP BY ALL HAVING count(*) >= 10
    ),
    usual AS (
        SELECT service_name, span_name, median_ns,
               {shared.percentile("abs(duration_ns - median_ns)", 50)} AS mad_ns
        FROM spans JOIN medians USING (service_name, span_name) GROUP BY ALL
    )
    SELECT *, (duration_ns - median_ns) / if(mad_ns = 0, 1, mad_ns) AS score
    FROM spans JOIN usual USING (service_name, span_name) WHERE score > 10
"""

FAILURE_TAG_PATTERNS = f"""
    WITH spans AS MATERIALIZED (
        SELECT row_number() OVER () AS id, status_code = 2 AS failed,
               list_concat(map_entries(span_attributes), map_entries(resource_attributes)) AS items
        FROM app_spans WHERE status_code IS NOT NULL
    ),
    tags AS (
        SELECT DISTINCT id, failed, item.key || '=' || item.value AS tag
        FROM (SELECT id, failed, unnest(items) AS item FROM spans)
        WHERE item.value IS NOT NULL AND item.key <> '{conventions.HTTP_STATUS_CODE}'
    ),
    patterns AS (
        SELECT failed, tag AS tag_1, '' AS tag_2, '' AS tag_3 FROM tags
        UNION ALL
        SELECT a.failed, a.tag, b.tag, '' FROM tags a JOIN tags b ON a.id = b.id AND a.tag < b.tag
        UNION ALL
        SELECT a.failed, a.tag, b.tag, c.tag FROM tags a
        JOIN tags b ON a.id = b.id AND a.tag < b.tag JOIN tags c ON b.id = c.id AND b.tag < c.tag
    ),
    counted AS (
        SELECT tag_1, tag_2, tag_3, count(*) AS span_count,
               count(*) FILTER (failed) AS failed_count,
               (SELECT count(*) FROM spans) AS all_spans,
               (SELECT count(*) FROM spans WHERE failed) AS all_failed
        FROM patterns GROUP BY tag_1, tag_2, tag_3
    )
    SELECT tag_1, tag_2, tag_3, span_count, failed_count,
           (failed_count / span_count) / (all_failed / all_spans) AS lift
    FROM counted
    WHERE failed_count >= 3 AND failed_count * 100 >= all_failed
      AND failed_count * all_spans >= 2 * span_count * all_failed
"""

EXTRACT_TRACE_CONTEXT = (
    f"SELECT * EXCLUDE (client_name, traceparent) FROM {_PARSED_HEADERS}"
)

REQUEST_TRACE_COVERAGE = f"""
    SELECT client_name, count(*) AS requests, count(traceparent) AS with_header,
           count(trace_id) AS "valid", count(*) FILTER (sampled) AS sampled,
           count(*) FILTER (is_traced) AS traced,
           count(*) FILTER (sampled AND NOT is_traced) AS lost,
           count(DISTINCT trace_id) AS trace_count
    FROM (
        SELECT DISTINCT ON (request_id) *, EXISTS (
            SELECT 1 FROM span_log span
            WHERE span.trace_id = request.trace_id AND span.parent_span_id = request.parent_span_id
        ) AS is_traced
        FROM {_PARSED_HEADERS} request
    )
    GROUP BY client_name
"""

DATABASE_LOAD_BY_ENDPOINT = f"""
    SELECT service_name, span_name, count(DISTINCT trace_id) AS trace_count,
           count(*) AS query_count, sum(query_us)::BIGINT AS total_query_us,
           max(trace_queries) AS max_trace_queries
    FROM (
        SELECT trace_id, greatest(max({shared.DURATION_US}), 0) AS query_us,
               count(*) OVER (PARTITION BY trace_id) AS trace_queries
        FROM {shared.QUERY_SPANS} GROUP BY trace_id, span_id
    ) LEFT JOIN (
        SELECT * FROM {shared.UNIFIED_SPANS} WHERE source = 'app' AND parent_span_id = 0
        QUALIFY row_number() OVER (
            PARTITION BY trace_id ORDER BY start_time_us, span_id, service_name, span_name
        ) = 1
    ) USING (trace_id)
    GROUP BY service_name, span_name
"""
