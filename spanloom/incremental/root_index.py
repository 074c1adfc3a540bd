"""Incrementally maintained index of root (user-issued) queries."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spanloom.functions.spans import is_child_query
from spanloom.functions.times import utc_date
from spanloom.incremental.endings import (
    TERMINAL_EVENT_FIELDS,
    LINK_FIELDS,
    TerminalEventStore,
)
from spanloom.operators.linking import (
    QUERY_KEY,
    join_end_event,
    get_recent_finished_queries,
    get_root_candidates,
)
from spanloom.operators.skew import skew_aware_join, filter_by_keys
from spanloom.operators.span_views import to_root_index_rows
from spanloom.sources.schemas import DATE, FLAG, LONG, TEXT, build_schema
from spanloom.sources.scratch import scratch_scope, stage
from spanloom.sources.tables import LoadId, Table

logger = logging.getLogger(__name__)

_SPAN_FIELDS = {
    "query_id": TEXT,
    "hostname": TEXT,
    "trace_id": TEXT,
    "query": TEXT,
    "start_time_us": LONG,
    "finish_time_us": LONG,
}
_QUERIES_SCHEMA = build_schema(
    **_SPAN_FIELDS, **LINK_FIELDS, was_root=FLAG, start_date=DATE, is_root=FLAG
)


@dataclass(frozen=True)
class MergeReport:
    """Counts of index rows inserted and deleted by a merge."""

    inserted: int = 0
    deleted: int = 0


class RootIndex:
    """Root index table, partitioned by start date and sorted by query id.

    A late-arriving terminal event can reclassify a root query as a child, and one with an even
    earlier event time can reverse that. Rows are therefore soft-deleted by moving them to the
    ``is_root=false`` partition, and terminal events are retained too.
    """

    def __init__(self, spark: SparkSession, root: str):
        partition_cols = ["start_date", "is_root"]
        self._queries = Table(
            spark, f"{root}/queries", _QUERIES_SCHEMA, partition_cols, ["query_id"]
        )
        self._endings = TerminalEventStore(spark, f"{root}/endings")

    def read(self) -> DataFrame:
        """Read the index with the schema of the root view."""
        return to_root_index_rows(self._queries.read().filter("is_root"))

    def merge(
        self,
        span_log: DataFrame,
        query_log: DataFrame,
        load_id: LoadId,
        now: datetime | None = None,
    ) -> MergeReport:
        """Merge new span log and query log rows, rewriting only the affected folders.

        Stored queries are rechecked only for new terminal events, and stored events are read only
        for the ids of new queries.
        """
        if self._queries.skips(load_id):
            return MergeReport()
        with scratch_scope(span_log.sparkSession):
            new_queries = stage(
                get_root_candidates(span_log).select(
                    *_SPAN_FIELDS, utc_date("start_time_us").alias("start_date")
                )
            )
            new_events = get_recent_finished_queries(query_log, now).select(
                *TERMINAL_EVENT_FIELDS
            )
            events = new_events.unionByName(
                self._endings.candidates_for(new_queries, now)
            )
            self._endings.add(new_events, load_id)
            stale_folders = self._folders_affected_by(new_events)
            updated_queries = _update_query_links(
                self._queries.read(stale_folders), new_queries, events
            )
            written_folders = self._queries.replace(
                self._queries.laid_out(updated_queries, ["query_id"]),
                stale_folders,
                load_id,
            )
        change_counts = self._queries.read(written_folders).selectExpr(
            "count_if(is_root AND NOT was_root)", "count_if(was_root AND NOT is_root)"
        )
        report = MergeReport(*change_counts.first())
        self._queries.merge_small_folders(["query_id"])
        logger.info("merged %s into %s: %s", load_id, self._queries.root, report)
        return report

    def _folders_affected_by(self, events: DataFrame) -> list[str]:
        """Return the folders containing queries whose linked event ``events`` may set or replace."""
        if not self._queries.current().folders:
            return []
        event_bounds = events.groupBy(*QUERY_KEY).agg(
            F.min("event_time").alias("earliest"), F.max("event_time").alias("latest")
        )
        min_event_us = lit(
            events.agg(F.min(unix_micros("event_time"))).first()[0]
        ).cast("bigint")
        candidates = self._queries.read_with_folder().filter(
            col("event_time").isNull()
            | (col("event_time") >= timestamp_micros(min_event_us))
        )
        affected = (
            skew_aware_join(
                filter_by_keys(candidates, events, "query_id"), event_bounds, QUERY_KEY
            )
            .filter("start_time_us <= unix_micros(latest)")
            .filter("event_time IS NULL OR event_time >= earliest")
        )
        # Safe to collect: at most one row per table folder.
        return [folder for (folder,) in affected.select("folder").distinct().collect()]


def _update_query_links(
    stored_queries: DataFrame, new_queries: DataFrame, events: DataFrame
) -> DataFrame:
    """Union stored and new queries, linking each to the earlier of its old and new event match."""
    queries = stored_queries.withColumn("old_link", _link_struct()).drop(*LINK_FIELDS)
    queries = queries.unionByName(new_queries, allowMissingColumns=True)
    return (
        join_end_event(queries, events, list(LINK_FIELDS))
        .withColumn("link", least("old_link", _link_struct()))
        .select(*queries.columns, "link.*")
        .withColumns(
            {"was_root": expr("is_root <=> true"), "is_root": ~is_child_query()}
        )
        .select(_QUERIES_SCHEMA.names)
    )


def _link_struct() -> Column:
    return when(col("event_time").isNotNull(), struct(*LINK_FIELDS))
