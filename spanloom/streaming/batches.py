"""Write streaming micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanloom.sources.scratch import scratch_scope
from spanloom.sources.tables import LoadId

FLUSH_INTERVAL_MS = 7500

_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# PySpark starts its callback server lazily, and that initialization is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, LoadId], object],
    checkpoint: str,
    flush_ms: int | None = FLUSH_INTERVAL_MS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query. If ``flush_ms`` is None, process the available data and stop.

    Spark replays an interrupted batch with the same batch ID, so each batch is passed with a
    :class:`LoadId` that lets tables skip replays. It includes the query ID stored in the
    checkpoint, so batches from a new checkpoint are not mistaken for replays.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with scratch_scope(spark):
            write_batch(
                batch,
                LoadId(
                    spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY), batch_id
                ),
            )

    trigger = (
        {"availableNow": True}
        if flush_ms is None
        else {"processingTime": f"{flush_ms} milliseconds"}
    )
    with _REGISTRATION_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch)
    return writer.trigger(**trigger).start(
        outputMode=output_mode, checkpointLocation=checkpoint
    )
