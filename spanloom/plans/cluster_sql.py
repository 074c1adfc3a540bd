"""DuckDB reference queries for :mod:`spanloom.plans.cluster`."""

import string

from spanloom import conventions
from spanloom.plans import shared_sql as shared

QUERY_FANOUT = """
    SELECT initial_query_id, count(DISTINCT (hostname, query_id)) AS child_queries,
           count(DISTINCT hostname) AS child_hosts,
           count(DISTINCT (hostname, query_id)) FILTER (type > 2) AS failed_children,
           make_timestamp(min(epoch_us(event_time_microseconds))) AS first_child_end,
           make_timestamp(max(epoch_us(event_time_microseconds))) AS last_child_end,
           (
               SELECT own.type FROM query_log own
               WHERE own.query_id = child.initial_query_id AND own.type > 1
               ORDER BY own.event_time_microseconds DESC, own.type DESC LIMIT 1
           ) AS root_end_type
    FROM query_log child WHERE type > 1 AND initial_query_id NOT IN ('', query_id)
    GROUP BY initial_query_id
"""

UNFINISHED_QUERIES = f"""
    WITH seen AS (
        SELECT DISTINCT hostname, query_id, type, epoch_us(event_time_microseconds) AS us
        FROM query_log WHERE us <= {shared.NOW_US}
    ),
    starts AS (
        SELECT *, lead(us) OVER (PARTITION BY hostname, query_id ORDER BY us) AS next_us
        FROM seen WHERE type = 1
    )
    SELECT hostname, query_id, make_timestamp(us) AS started_at,
           make_timestamp(next_us) AS next_start_at,
           (coalesce(next_us, {shared.NOW_US}) - us) // 1000000 AS open_seconds
    FROM starts
    WHERE NOT EXISTS (
        SELECT 1 FROM seen
        WHERE seen.hostname = starts.hostname AND seen.query_id = starts.query_id
          AND seen.type > 1 AND seen.us >= starts.us AND (next_us IS NULL OR seen.us < next_us)
    )
"""

QUERY_OUTCOMES_BY_SHARD = """
    SELECT CASE grouping(event_date, shard, replica)
               WHEN 0 THEN 'replica' WHEN 1 THEN 'shard' WHEN 3 THEN 'day' ELSE 'all' END AS grain,
           event_date, shard, replica,
           count(*) FILTER (type = 1) AS started, count(*) FILTER (type = 2) AS finished,
           count(*) FILTER (type = 3) AS failed_before_start,
           count(*) FILTER (type = 4) AS failed_running,
           count(*) FILTER (type > 2) / nullif(count(*) FILTER (type > 1), 0) AS failure_rate
    FROM (
        SELECT event_date, type, coalesce(shard, 'unknown') AS shard,
               coalesce(replica, 'unknown') AS replica
        FROM (SELECT DISTINCT * FROM query_log) LEFT JOIN topology USING (hostname)
    )
    GROUP BY ROLLUP (event_date, shard, replica)
"""

NODE_STRAGGLERS = f"""
    WITH answers AS (
        SELECT trace_id, parent_span_id, attribute['{conventions.SERVER_ADDRESS}'] AS peer,
               max(finish_time_us) AS answered
        FROM span_log
        WHERE operation_name = '{conventions.REMOTE_CALL_OPERATION}'
          AND parent_span_id <> 0 AND peer <> ''
        GROUP BY ALL
    ),
    fans AS (
        SELECT list(peer ORDER BY answered DESC, peer) AS peers,
               list(answered ORDER BY answered DESC) AS times
        FROM answers GROUP BY trace_id, parent_span_id HAVING count(*) > 1
    )
    SELECT peer, count(*) AS fanouts, count(*) FILTER (peer = straggler) AS times_last,
           sum(if(peer = straggler, behind, 0))::BIGINT AS total_lag_us,
           max(if(peer = straggler, behind, 0)) AS max_lag_us
    FROM (
        SELECT unnest(peers) AS peer, peers[1] AS straggler, times[1] - times[2] AS behind FROM fans
    )
    GROUP BY peer
"""

NODE_QUERY_CONCURRENCY = f"""
    WITH runs AS (
        SELECT DISTINCT hostname, trace_id, span_id, start_time_us, finish_time_us
        FROM {shared.QUERY_SPANS} WHERE finish_time_us > start_time_us
    ),
    loads AS (
        SELECT run.*, count(*) AS at_once
        FROM runs run JOIN runs other
          ON other.hostname = run.hostname AND other.start_time_us <= run.start_time_us
         AND other.finish_time_us > run.start_time_us
        GROUP BY ALL
    )
    SELECT hostname, {shared.START_HOUR} AS hour_start, count(*) AS runs_started,
           max(at_once) AS peak_running,
           first(start_time_us ORDER BY at_once DESC, start_time_us) AS peak_at_us
    FROM loads GROUP BY ALL
"""

NODE_CALL_SKEW = f"""
    WITH kept AS {shared.DEDUPLICATED_SPANS}
    SELECT parent_host, child_host, count(*) AS call_count,
           count(*) FILTER (sticks_out) AS outside_count,
           {shared.percentile("offset_us", 50)} AS median_offset_us
    FROM (
        SELECT parent.hostname AS parent_host, child.hostname AS child_host,
               child.start_time_us < parent.start_time_us
                   OR child.finish_time_us > parent.finish_time_us AS sticks_out,
               (child.start_time_us + child.finish_time_us
                   - parent.start_time_us - parent.finish_time_us) / 2 AS offset_us
        FROM kept child JOIN kept parent
          ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
        WHERE child.parent_span_id <> 0 AND parent.hostname <> child.hostname
    )
    GROUP BY ALL
"""

NODE_HOURLY_LOAD = f"""
    WITH counts AS (
        SELECT hostname, {shared.START_HOUR} AS hour_start, count(*) AS spans
        FROM span_log GROUP BY ALL
    ),
    grid AS (
        SELECT hostname, unnest((
            SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM counts
        )) AS hour_start
        FROM topology
    ),
    filled AS (
        SELECT hostname, hour_start, coalesce(spans, 0) AS span_count,
               count(spans) OVER (PARTITION BY hostname ORDER BY hour_start) AS active_hours
        FROM grid LEFT JOIN counts USING (hostname, hour_start)
    )
    SELECT hostname, hour_start, span_count,
           avg(span_count) OVER (
               PARTITION BY hostname ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
           ) AS trailing_mean,
           count(*) FILTER (span_count = 0) OVER (
               PARTITION BY hostname, active_hours ORDER BY hour_start
           ) AS silent_hours
    FROM filled
"""

_DURATIONS = f"(SELECT *, {shared.DURATION_US} AS us FROM span_log WHERE us >= 0)"

OPERATION_LATENCY = f"""
    SELECT operation_name, hostname, count(*) AS span_count, sum(us)::BIGINT AS total_us,
           {shared.percentile("us", 50)} AS p50_us, {shared.percentile("us", 95)} AS p95_us,
           {shared.percentile("us", 99)} AS p99_us, max(us) AS max_us
    FROM {_DURATIONS} GROUP BY GROUPING SETS ((operation_name, hostname), (operation_name))
"""

STATEMENT_FINGERPRINTS = rf"""
    WITH unquoted AS (
        SELECT {shared.STATEMENT} AS original, {shared.DURATION_US} AS us,
               translate(regexp_replace(original, '''[^'']*''', '?', 'g'),
                         '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS lowered
        FROM {shared.QUERY_SPANS}
    )
    SELECT regexp_replace(
               trim(regexp_replace(regexp_replace(lowered, '\b[0-9]+\b', '?', 'g'),
                                   '[ \t\r\n]+', ' ', 'g'), ' '),
               '\?([,. ]*\?)+', '?', 'g'
           ) AS fingerprint,
           count(*) AS query_count, count(DISTINCT original) AS statement_count,
           sum(us)::BIGINT AS total_us, max(us) AS max_us
    FROM unquoted GROUP BY ALL
"""

ATTRIBUTE_CATALOG = """
    WITH items AS (
        SELECT 'db' AS source, unnest(map_entries(attribute)) AS item FROM span_log
        UNION ALL SELECT 'app_span', unnest(map_entries(span_attributes)) FROM app_spans
        UNION ALL SELECT 'app_resource', unnest(map_entries(resource_attributes)) FROM app_spans
    ),
    counted AS (
        SELECT source, item.key AS attribute_key, coalesce(item.value, '') AS shown,
               count(*) AS uses
        FROM items GROUP BY ALL
    )
    SELECT source, attribute_key, sum(uses)::BIGINT AS entry_count,
           coalesce(sum(uses) FILTER (shown = ''), 0)::BIGINT AS blank_count,
           count(*) FILTER (shown <> '') AS value_count,
           (max(strlen(shown)) FILTER (shown <> ''))::INTEGER AS max_bytes,
           first(shown ORDER BY uses DESC, shown) FILTER (shown <> '') AS top_value,
           max(uses) FILTER (shown <> '') AS top_count
    FROM counted GROUP BY ALL
"""

APPROX_HEAVY_TAGS = """
    SELECT field, field_value, count(*) AS count_estimate,
           (SELECT count(*) FROM span_log) AS total_rows
    FROM (
        SELECT 'trace_id' AS field, trace_id AS field_value FROM span_log
        UNION ALL
        SELECT 'attribute.' || unnest(map_keys(attribute)), unnest(map_values(attribute))
        FROM span_log
    )
    GROUP BY field, field_value HAVING count(*) >= 0.002 * (SELECT count(*) FROM span_log)
"""

# Exact counts for validating the approx_trace_counts estimates.
EXACT_TRACE_COUNTS = """
    SELECT finish_date, hostname, count(*) AS span_count, count(DISTINCT trace_id) AS trace_count
    FROM span_log GROUP BY CUBE (finish_date, hostname)
"""

# Sorted durations from which approx_latency_quantiles selects its quantile values.
SORTED_DURATIONS = f"""
    SELECT operation_name, finish_date, list(us ORDER BY us) AS durations
    FROM {_DURATIONS} GROUP BY GROUPING SETS ((operation_name, finish_date), (operation_name))
"""
