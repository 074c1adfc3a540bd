"""DuckDB SQL fragments shared by the queries that compute expected results."""

from spanloom import conventions
from spanloom.functions.times import days_before, epoch_us
from spanloom.operators.linking import LOOK_BACK_DAYS
from spanloom.plans import defaults


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def with_map_entry(map_expr: str, key: str, value_expr: str) -> str:
    """Build a SQL expression that adds or overwrites one map entry."""
    return f"map_concat({map_expr}, MAP {{'{key}': {value_expr}}})"


NOW_US = epoch_us(defaults.NOW)
RANGE_START_US = epoch_us(defaults.NOW - defaults.DASHBOARD_RANGE)
LOOK_BACK_CUTOFF = f"DATE '{days_before(defaults.NOW, LOOK_BACK_DAYS)}'"

SPAN_QUERY_ID = f"coalesce(attribute['{conventions.QUERY_ID}'], '')"
DECLARED_INITIAL_QUERY_ID = f"attribute['{conventions.INITIAL_QUERY_ID}']"
STATEMENT = f"coalesce(attribute['{conventions.STATEMENT}'], '')"
ATTRIBUTES_WITH_ADDRESS = with_map_entry(
    "attribute", conventions.SERVER_ADDRESS, "hostname"
)
DURATION_US = "(finish_time_us - start_time_us)"
START_MS = "make_timestamp(start_time_us // 1000 * 1000)"
FINISH_MS = "make_timestamp(finish_time_us // 1000 * 1000)"
START_HOUR = "date_trunc('hour', make_timestamp(start_time_us))"
STARTS_IN_RANGE = f"start_time_us // 1000 * 1000 BETWEEN {RANGE_START_US} AND {NOW_US}"

RECENT_END_EVENTS = (
    f"(SELECT * FROM query_log WHERE type > 1 AND event_date > {LOOK_BACK_CUTOFF})"
)

QUERY_SPANS = f"(SELECT *, {SPAN_QUERY_ID} AS query_id FROM span_log WHERE operation_name = 'query')"

LINKED_SPANS = f"""(
    SELECT span.*, ending.event_us, ending.initial_query_id,
           CASE WHEN ending.initial_query_id NOT IN ('', span.query_id)
                THEN {with_map_entry("span.addressed", conventions.INITIAL_QUERY_ID, "initial_query_id")}
                ELSE span.addressed END AS resources
    FROM (
        SELECT *, {ATTRIBUTES_WITH_ADDRESS} AS addressed,
               CASE WHEN operation_name = 'query' THEN {SPAN_QUERY_ID} END AS query_id
        FROM span_log
    ) span
    ASOF LEFT JOIN (
        SELECT hostname, query_id, epoch_us(event_time) AS event_us,
               min(initial_query_id) AS initial_query_id
        FROM {RECENT_END_EVENTS} GROUP BY ALL
    ) ending
      ON span.hostname = ending.hostname AND span.query_id = ending.query_id
     AND span.start_time_us <= ending.event_us
)"""

ROOTS = f"""(
    SELECT hostname AS "Replica", trace_id AS TraceId, query_id, {STATEMENT} AS "query",
           {START_MS} AS "Start", {FINISH_MS} AS "End"
    FROM {LINKED_SPANS}
    WHERE operation_name = 'query' AND resources['{conventions.INITIAL_QUERY_ID}'] IS NULL
)"""

TRACE_QUERY_IDS = f"""(
    SELECT DISTINCT * FROM (
        SELECT trace_id, unnest([{SPAN_QUERY_ID}, {DECLARED_INITIAL_QUERY_ID}]) AS query_id FROM span_log
    ) WHERE query_id <> ''
)"""

DEDUPLICATED_SPANS = f"""(
    SELECT * EXCLUDE (attribute), coalesce(attribute['{conventions.THREAD_NUM}'], '') AS thread
    FROM span_log
    QUALIFY row_number() OVER (
        PARTITION BY trace_id, span_id
        ORDER BY finish_time_us DESC, start_time_us DESC, parent_span_id DESC,
                 operation_name DESC, hostname DESC, thread DESC
    ) = 1
)"""

VALID_APP_SPANS = """(
    SELECT * REPLACE (
               lower(trace_id) AS trace_id, lower(span_id) AS span_id,
               lower(parent_span_id) AS parent_span_id,
               make_timestamp(epoch_us(started_at)) AS started_at
           ),
           make_timestamp(epoch_us(started_at) + duration_ns // 1000) AS ended_at
    FROM app_spans
    WHERE COLUMNS(*) IS NOT NULL
      AND list_count(map_values(span_attributes)) = cardinality(span_attributes)
      AND list_count(map_values(resource_attributes)) = cardinality(resource_attributes)
      AND regexp_full_match(trace_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
      AND regexp_full_match(span_id, '[[:xdigit:]]{16}')
      AND regexp_full_match(parent_span_id, '([[:xdigit:]]{16})?')
      AND duration_ns >= 0
)"""

UNIFIED_SPANS = f"""(
    SELECT 'app' AS source, trace_id,
           try_cast('0x' || span_id AS UBIGINT)::DECIMAL(20, 0) AS span_id,
           try_cast('0x0' || parent_span_id AS UBIGINT)::DECIMAL(20, 0) AS parent_span_id,
           service_name, span_name, epoch_us(started_at) AS start_time_us,
           duration_ns / 1000000 AS duration_ms, status_code = 2 AS failed
    FROM {VALID_APP_SPANS}
    UNION ALL
    SELECT 'db', trace_id, span_id, parent_span_id, '{conventions.DATABASE_SERVICE}',
           operation_name, start_time_us, {DURATION_US} / 1000, false
    FROM span_log
)"""

LATEST_SESSIONS = """(
    SELECT user_id, count(*) OVER everything AS session_count,
           (sum(clicks) OVER everything)::BIGINT AS total_clicks,
           make_timestamp(epoch_us(created_at)) AS last_created_at, clicks AS last_clicks,
           platform AS last_platform, clicks = 16 AND platform = 'Rat' AS is_match
    FROM user_sessions
    WINDOW everything AS (PARTITION BY user_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY created_at DESC, session_id DESC, clicks DESC, platform DESC
    ) = 1
)"""

SAMPLING_HASH_FRACTION = "('0x' || left(md5(trace_id), 8))::BIGINT / 2 ** 32"


def percentile(value_expr: str, percent: int) -> str:
    """Build SQL for the nearest-rank percentile of a group's non-null values."""
    return f"list({value_expr} ORDER BY {value_expr} NULLS LAST)[(count({value_expr}) * {percent} + 99) // 100]"


def with_table_filters(statement: str, **table_filters: str) -> str:
    """Wrap a statement in CTEs that shadow each named table and apply its filter clause."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM main.{name} {clause})"
        for name, clause in table_filters.items()
    )
    return f"(WITH {ctes} SELECT * FROM ({statement}))"
