"""Replay stored tables through a streaming job to backfill its output table."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from spanloom.sources.files import LOG_COMPRESSION, HadoopFileSystem
from spanloom.sources.readers import read_stream

logger = logging.getLogger(__name__)

NUM_DELIVERIES = 3
BYTES_PER_BATCH = 256 * 2**30

_BOUNDARY_SAMPLE_SIZE = 1000


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., StreamingQuery],
    store: str,
    source: str,
    deliveries: int = NUM_DELIVERIES,
) -> None:
    """Split each table into consecutive deliveries, in arrival order, and run the job on each.

    ``tables`` must be read directly from files. ``job`` is called with one stream per table,
    ``checkpoint`` and ``flush_ms``. It stops after each delivery and resumes from its checkpoint.

    The staged data and the checkpoint are saved in ``store``, keyed by ``source``, so an
    interrupted replay resumes where it stopped and a completed one is skipped with a warning.
    Raises ``ValueError`` if the source files have since changed, to avoid double-counting rows.
    """
    spark = tables[0].sparkSession
    replay_dir = f"{store}/_replays/{_digest([source.rstrip('/')])}"
    fs = HadoopFileSystem(spark, replay_dir)
    fingerprint = _digest(
        [path for table in tables for path in sorted(table.inputFiles())]
    )

    own_staging_id = None
    if not fs.exists(f"{replay_dir}/plan"):
        own_staging_id = uuid.uuid4().hex
        for index, table in enumerate(tables):
            writer = _with_delivery(table, deliveries).write.partitionBy("delivery")
            writer.parquet(
                f"{replay_dir}/{own_staging_id}/pending/{index}",
                compression=LOG_COMPRESSION,
            )
            fs.make_folder(f"{replay_dir}/{own_staging_id}/inbox/{index}")
        fs.create_text(f"{replay_dir}/plan", f"{own_staging_id} {fingerprint}")

    staging_id, planned_fingerprint = fs.read_text(f"{replay_dir}/plan").split()
    if planned_fingerprint != fingerprint:
        raise ValueError(f"{source} has changed since it was replayed into {store}")
    if fs.exists(f"{replay_dir}/done"):
        logger.warning("skipped %s, which %s already holds", source, store)
        return

    _deliver(tables, job, f"{replay_dir}/{staging_id}", deliveries)
    fs.create_text(f"{replay_dir}/done", "")
    if own_staging_id:
        fs.remove(f"{replay_dir}/{own_staging_id}")


def _deliver(
    tables: Sequence[DataFrame],
    job: Callable[..., StreamingQuery],
    staging_dir: str,
    deliveries: int,
) -> None:
    spark = tables[0].sparkSession
    fs = HadoopFileSystem(spark, staging_dir)
    streams = [
        read_stream(
            spark, f"{staging_dir}/inbox/{index}", table.schema, BYTES_PER_BATCH
        )
        for index, table in enumerate(tables)
    ]
    for delivery in range(deliveries):
        for index in range(len(tables)):
            partition_dir = f"{staging_dir}/pending/{index}/delivery={delivery}"
            if fs.exists(partition_dir):
                fs.move(partition_dir, f"{staging_dir}/inbox/{index}/{delivery}")
        job(
            *streams, checkpoint=f"{staging_dir}/checkpoint", flush_ms=None
        ).awaitTermination()


def _digest(paths: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:32]


def _with_delivery(table: DataFrame, deliveries: int) -> DataFrame:
    """Assign rows to deliveries of roughly equal size, ordered by file path and row index.

    As in range partitioning, the boundaries are chosen from a fixed-size sample.
    """
    position = struct("_metadata.file_path", "_metadata.row_index")
    fraction = min(_BOUNDARY_SAMPLE_SIZE / max(table.count(), 1), 1.0)
    samples = sorted(
        row[0] for row in table.select(position).sample(fraction, seed=0).collect()
    )
    delivery = lit(0)
    for index in range(1, deliveries if samples else 1):
        file_path, row_index = samples[len(samples) * index // deliveries]
        boundary = struct(lit(file_path), lit(row_index).cast("bigint"))
        delivery += (position >= boundary).cast("int")
    return table.withColumn("delivery", delivery)
