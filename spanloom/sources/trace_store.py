"""The trace store: its tables, and SQL views over all committed loads.

The store has the same layout as a data folder, so its root can be any job's ``data_dir``.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from spanloom.conventions import SESSIONS_VIEW
from spanloom.functions.times import year_month
from spanloom.operators.sessions import users_by_last_session
from spanloom.operators.span_views import (
    Views,
    normalize_spans,
    register_views,
    build_span_views,
)
from spanloom.sources.files import LOG_COMPRESSION
from spanloom.sources.query_index import QueryIndex
from spanloom.sources.readers import Inputs
from spanloom.sources.schemas import INT, QUERY_LOG, TOPOLOGY
from spanloom.sources.session_store import (
    replace_sessions,
    session_store,
    write_sessions,
)
from spanloom.sources.sinks import write_noop
from spanloom.sources.span_store import (
    ROW_ORDER,
    compact_span_log,
    span_store,
    write_span_log,
)
from spanloom.sources.tables import LoadId, Table

_EVENT_MONTH_COLUMN = "event_month"
_EVENT_SORT_COLUMNS = ["event_date", "query_id"]
_EVENT_ID_COLUMNS = ["query_id", "initial_query_id"]


def folder_views(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> Views:
    """Build span views over the current data in ``data_dir``, plus a sessions view if available."""
    inputs = Inputs(spark, data_dir)
    views = build_span_views(
        normalize_spans(inputs.span_log, inputs.query_log, inputs.topology, now)
    )
    return (
        {**views, SESSIONS_VIEW: inputs.user_sessions}
        if inputs.has("user_sessions")
        else views
    )


class TraceStore:
    """The trace store at ``root``. Opening it requires only its path and reads no data.

    The lookback window for links ends at ``now``, which defaults to the time of each statement.
    """

    def __init__(self, spark: SparkSession, root: str, now: datetime | None = None):
        self.spark = spark
        self.root = str(root)
        self._now = now
        path = self.current().path
        event_schema = StructType([*QUERY_LOG, StructField(_EVENT_MONTH_COLUMN, INT)])
        self.spans = span_store(spark, path("span_log"))
        self.query_index = QueryIndex(self.spans)
        self.events = Table(
            spark,
            path("query_log"),
            event_schema,
            [_EVENT_MONTH_COLUMN],
            _EVENT_ID_COLUMNS,
            LOG_COMPRESSION,
        )
        self.topology = Table(spark, path("topology"), TOPOLOGY)
        self.sessions = session_store(spark, path("user_sessions"))

    def current(self) -> Inputs:
        """Return the current state of the tables as job inputs."""
        return Inputs(self.spark, self.root)

    def set_up(
        self,
        log: DataFrame,
        query_log: DataFrame,
        topology: DataFrame,
        sessions: DataFrame | None = None,
    ) -> None:
        """Truncate and reload both logs, then replace the topology and, if given, the sessions."""
        for table in (self.spans, self.events):
            table.create()
            table.truncate()
        self.append(log, query_log)
        self.topology.replace(topology)
        self.sessions.create()
        if sessions is not None:
            replace_sessions(sessions, self.sessions)

    def append(
        self,
        log: DataFrame | None = None,
        query_log: DataFrame | None = None,
        sessions: DataFrame | None = None,
        load: LoadId | None = None,
    ) -> None:
        """Append rows. A ``load`` ID makes it safe to retry after a partial failure."""
        if log is not None:
            write_span_log(log, self.spans, load)
            self.spans.merge_small_folders(ROW_ORDER)
            self.query_index.update()
        if query_log is not None:
            events = query_log.withColumn(_EVENT_MONTH_COLUMN, year_month("event_date"))
            self.events.append(self.events.laid_out(events, _EVENT_SORT_COLUMNS), load)
            self.events.merge_small_folders(_EVENT_SORT_COLUMNS)
        if sessions is not None:
            write_sessions(sessions, self.sessions, load=load)

    def compact(self) -> None:
        """Compact the span log and update the query index."""
        compact_span_log(self.spans)
        self.query_index.update()

    def register_views(self) -> None:
        """Register this store's views for ``query_views``, refreshed for each statement."""
        register_views(
            self.spark, partial(folder_views, self.spark, self.root, self._now)
        )

    def sql(self, query: str, /, **params: Any) -> DataFrame:
        """Run SQL over the store's views. The result is pinned to the current snapshot."""
        self.register_views()
        return self.spark.sql(query, args=params)


def set_up_store(
    inputs: Inputs, root: str, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Reload all tables, register the views, and run the sample session query.

    This is idempotent. All inputs are opened before any table is truncated, and the first failing
    step raises its error. Returns the store's relations keyed by name.
    """
    store = TraceStore(inputs.spark, root, now)
    store.set_up(
        inputs.span_log, inputs.query_log, inputs.topology, inputs.user_sessions
    )
    store.register_views()

    views = folder_views(inputs.spark, store.root, now)
    sample_query = users_by_last_session(views[SESSIONS_VIEW])
    write_noop(sample_query)
    return {"span_log": store.spans.read(), **views, "sample_query": sample_query}
