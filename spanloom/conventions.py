"""Names and codes shared by span producers, SQL users and tracing backends."""

# Attribute keys on database spans.
QUERY_ID = "clickhouse.query_id"
INITIAL_QUERY_ID = "clickhouse.initial_query_id"
THREAD_NUM = "clickhouse.thread_num"
STATEMENT = "db.statement"
TABLE = "db.table"
SERVER_ADDRESS = "server.address"
SERVER_SHARD = "server.shard"
SERVER_REPLICA = "server.replica"

# Attribute keys on application spans.
SERVICE_VERSION = "service.version"
HTTP_STATUS_CODE = "http.status_code"

# Service names: the database in views, the database in exports, and the load generator.
DATABASE_SERVICE = "ClickHouse"
EXPORTED_SERVICE = "clickhouse"
TEST_LOAD_SERVICE = "loadgenerator"

# Operation names for queries and remote calls to other nodes.
QUERY_OPERATION = "query"
REMOTE_CALL_OPERATION = "RemoteFetch"

# SQL view names for spans, the index of root (user-issued) queries, and sessions.
SPANS_VIEW = "otel_traces"
ROOTS_VIEW = "otel_traces_trace_id_ts"
SESSIONS_VIEW = "sessions"

# Query log event types.
QUERY_STARTED = 1
QUERY_FINISHED = 2
QUERY_FAILED_BEFORE_START = 3
QUERY_FAILED_RUNNING = 4

# Status code of a failed application span.
STATUS_FAILED = 2
