"""DuckDB SQL equivalents of :mod:`spanloom.plans.structure`."""

from spanloom.plans import defaults
from spanloom.plans import shared_sql as shared

_TREE_CTES = f"""
    WITH RECURSIVE kept AS MATERIALIZED (
        SELECT *, nullif(parent_span_id, 0) AS parent_id,
               greatest({shared.DURATION_US}, 0) AS busy_us
        FROM {shared.DEDUPLICATED_SPANS}
    ),
    roots AS (
        SELECT * FROM kept ANTI JOIN kept parent
          ON parent.trace_id = kept.trace_id AND parent.span_id = kept.parent_id
    ),
    clipped AS MATERIALIZED (
        SELECT child.trace_id, child.span_id, child.parent_id,
               greatest(child.start_time_us, parent.start_time_us) AS from_us,
               least(child.finish_time_us, parent.finish_time_us) AS to_us
        FROM kept child JOIN kept parent
          ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_id
        WHERE child.span_id <> parent.span_id
    ),
    placed AS (
        SELECT *, [span_id] AS ids, [operation_name] AS operations, start_time_us AS root_start_us
        FROM roots
        UNION ALL
        SELECT kept.*, list_append(ids, kept.span_id),
               list_append(operations, kept.operation_name), root_start_us
        FROM placed JOIN kept ON kept.trace_id = placed.trace_id AND kept.parent_id = placed.span_id
    )
"""

_CRITICAL_PATH_CTES = f"""
    {_TREE_CTES},
    choices AS (
        SELECT trace_id, span_id AS parent_id, NULL::DECIMAL(20, 0) AS span_id,
               finish_time_us AS from_us, finish_time_us AS to_us
        FROM kept
        UNION ALL (
            SELECT trace_id, parent_id, clipped.span_id, clipped.from_us, clipped.to_us
            FROM choices JOIN clipped USING (trace_id, parent_id)
            WHERE clipped.to_us > clipped.from_us AND clipped.to_us <= choices.from_us
            QUALIFY row_number() OVER (
                PARTITION BY trace_id, parent_id ORDER BY clipped.to_us DESC, clipped.span_id
            ) = 1
        )
    ),
    on_path AS (
        SELECT trace_id, span_id, 0 AS depth FROM roots
        UNION ALL
        SELECT choices.trace_id, choices.span_id, depth + 1
        FROM on_path JOIN choices
          ON choices.trace_id = on_path.trace_id AND choices.parent_id = on_path.span_id
        WHERE choices.span_id IS NOT NULL
    ),
    marked AS (
        SELECT kept.*, depth, if(depth IS NULL, 0, busy_us - covered_us)::BIGINT AS critical_us
        FROM kept LEFT JOIN on_path USING (trace_id, span_id) JOIN (
            SELECT trace_id, parent_id AS span_id, sum(to_us - from_us) AS covered_us
            FROM choices GROUP BY trace_id, parent_id
        ) USING (trace_id, span_id)
    )
"""

TRACE_BOUNDS = """
    SELECT trace_id AS TraceId,
           min(start_time_us) // 1000000 AS "Start", max(finish_time_us) // 1000000 AS "End",
           min(start_time_us) // 1000 AS StartMs, max(finish_time_us) // 1000 AS EndMs
    FROM span_log GROUP BY trace_id
"""

TRACE_INTEGRITY = """
    SELECT trace_id, count(*) AS row_count, count(DISTINCT span_id) AS span_count,
           count(DISTINCT span_id) FILTER (versions > 1) AS conflicting_spans,
           count(DISTINCT span_id) FILTER (parent_span_id = 0) AS root_spans,
           count(DISTINCT span_id) FILTER (parent_span_id <> 0 AND NOT has_parent) AS orphan_spans,
           count(DISTINCT span_id) FILTER (finish_time_us < start_time_us) AS backward_spans
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM span_log parent
            WHERE parent.trace_id = span.trace_id AND parent.span_id = span.parent_span_id
        ) AS has_parent
        FROM span_log span
    ) JOIN (
        SELECT trace_id, span_id, count(DISTINCT (
            parent_span_id, operation_name, start_time_us, finish_time_us, hostname
        )) AS versions
        FROM span_log GROUP BY ALL
    ) USING (trace_id, span_id)
    GROUP BY trace_id
"""

SAMPLE_TRACES = f"""
    SELECT * EXCLUDE (finish_date, attribute) FROM span_log
    WHERE {shared.SAMPLING_HASH_FRACTION} < {defaults.SAMPLE_PROBABILITY}
"""

SPAN_TREE = f"""
    {_TREE_CTES}
    SELECT trace_id, span_id, ids[1] AS root_span_id, (len(ids) - 1)::INTEGER AS depth,
           list_aggregate(ids::VARCHAR[], 'string_agg', '/') AS path,
           kept.start_time_us - root_start_us AS start_offset_us
    FROM kept LEFT JOIN placed USING (trace_id, span_id)
"""

SPAN_SELF_TIME = f"""
    {_TREE_CTES},
    edges AS (
        SELECT trace_id, parent_id, unnest([from_us, to_us]) AS us, unnest([1, -1]) AS step
        FROM clipped WHERE to_us > from_us
    ),
    stretches AS (
        SELECT trace_id, parent_id, sum(sum(step)) OVER family AS running,
               lead(us) OVER family - us AS length_us
        FROM edges GROUP BY trace_id, parent_id, us
        WINDOW family AS (PARTITION BY trace_id, parent_id ORDER BY us)
    )
    SELECT trace_id, span_id, operation_name, coalesce(children, 0) AS child_count,
           busy_us AS duration_us, coalesce(covered, 0)::BIGINT AS covered_us,
           busy_us - covered_us AS self_us
    FROM kept LEFT JOIN (
        SELECT trace_id, parent_id AS span_id, count(*) AS children
        FROM clipped GROUP BY trace_id, parent_id
    ) USING (trace_id, span_id) LEFT JOIN (
        SELECT trace_id, parent_id AS span_id, sum(length_us) AS covered
        FROM stretches WHERE running > 0 GROUP BY trace_id, parent_id
    ) USING (trace_id, span_id)
"""

CRITICAL_PATH = f"""
    {_CRITICAL_PATH_CTES}
    SELECT trace_id, span_id, operation_name, depth, critical_us FROM marked WHERE depth IS NOT NULL
"""

CRITICAL_TIME_BY_OPERATION = f"""
    {_CRITICAL_PATH_CTES}
    SELECT operation_name, hostname, count(*) AS span_count, count(depth) AS path_count,
           sum(critical_us)::BIGINT AS critical_us
    FROM marked GROUP BY operation_name, hostname
"""

FLAME_GRAPH = f"""
    {_TREE_CTES}
    SELECT array_to_string([replace(step, ';', ':') FOR step IN operations], ';') AS call_stack,
           (len(operations) - 1)::INTEGER AS depth, count(*) AS span_count,
           count(DISTINCT trace_id) AS trace_count, sum(busy_us)::BIGINT AS total_us,
           sum(greatest(busy_us - coalesce(children_us, 0), 0))::BIGINT AS self_us
    FROM placed LEFT JOIN (
        SELECT trace_id, parent_id AS span_id, sum(busy_us) AS children_us
        FROM kept GROUP BY trace_id, parent_id
    ) USING (trace_id, span_id)
    GROUP BY ALL
"""

SUBTREE_TOTALS = f"""
    {_TREE_CTES},
    below AS (
        SELECT *, unnest(ids) AS top_id, unnest(operations) AS top_operation,
               len(ids) - generate_subscripts(ids, 1) AS steps,
               NOT EXISTS (
                   SELECT 1 FROM kept
                   WHERE kept.trace_id = placed.trace_id AND kept.parent_id = placed.span_id
               ) AS is_leaf
        FROM placed
    )
    SELECT trace_id, top_id AS span_id, count(*) AS span_count,
           count(DISTINCT hostname) AS host_count, max(steps)::INTEGER AS height,
           sum(if(is_leaf, busy_us, 0))::BIGINT AS leaf_time_us,
           max(finish_time_us) AS last_finish_us
    FROM below WHERE top_operation = 'query' GROUP BY trace_id, top_id
"""

CORRECT_CLOCK_SKEW = f"""
    {_TREE_CTES},
    shifted AS (
        SELECT *, 0::BIGINT AS shift FROM roots
        UNION ALL
        SELECT child.*, CASE
            WHEN child.hostname = parent.hostname THEN shift
            WHEN child.start_time_us >= parent.start_time_us + shift
             AND child.finish_time_us <= parent.finish_time_us + shift THEN 0
            ELSE parent.start_time_us + shift - child.start_time_us + greatest(
                0, parent.finish_time_us - parent.start_time_us
                   - (child.finish_time_us - child.start_time_us)
            ) // 2 END
        FROM shifted parent JOIN kept child
          ON child.trace_id = parent.trace_id AND child.parent_id = parent.span_id
    )
    SELECT trace_id, span_id, coalesce(shift, 0) AS shift_us,
           kept.start_time_us + shift_us AS adjusted_start_us,
           kept.finish_time_us + shift_us AS adjusted_finish_us
    FROM kept LEFT JOIN shifted USING (trace_id, span_id)
"""

QUERY_THREAD_USAGE = f"""
    {_TREE_CTES},
    work AS (
        SELECT placed.trace_id, kept.span_id, placed.hostname, placed.thread,
               placed.start_time_us, placed.finish_time_us
        FROM placed JOIN kept
          ON kept.trace_id = placed.trace_id AND kept.hostname = placed.hostname
         AND kept.span_id = ids[len(ids) - list_position(list_reverse(operations)[2:], 'query')]
        WHERE placed.thread <> '' AND placed.busy_us > 0
    ),
    stretches AS (
        SELECT *,
               lead(from_us) OVER (PARTITION BY trace_id, span_id ORDER BY from_us) - from_us AS us
        FROM (
            SELECT DISTINCT trace_id, span_id, unnest([start_time_us, finish_time_us]) AS from_us
            FROM work
        )
    ),
    busy AS (
        SELECT DISTINCT trace_id, span_id, hostname, thread, from_us, us
        FROM work JOIN stretches USING (trace_id, span_id)
        WHERE start_time_us <= from_us AND from_us < finish_time_us
    )
    SELECT * FROM (
        SELECT trace_id, span_id, hostname, count(*) AS thread_count, sum(us)::BIGINT AS busy_us,
               max(us)::BIGINT AS max_thread_us
        FROM (SELECT trace_id, span_id, hostname, thread, sum(us) AS us FROM busy GROUP BY ALL)
        GROUP BY ALL
    ) JOIN (
        SELECT trace_id, span_id, sum(us)::BIGINT AS active_us, max(threads) AS peak_threads
        FROM (SELECT trace_id, span_id, from_us, us, count(*) AS threads FROM busy GROUP BY ALL)
        GROUP BY ALL
    ) USING (trace_id, span_id)
"""
