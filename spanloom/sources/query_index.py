"""Secondary index on the span store, mapping query IDs to the spans that reference them.

Query IDs are stored in the attribute map, the log's widest column, where predicate pushdown does
not apply. The index stores them in one sorted column with Bloom filters, so a lookup reads only a
few row groups.

Each store folder is indexed separately. Folders are immutable, so entries cannot become stale:
entries for replaced folders are ignored, and unindexed folders fall back to a scan.
"""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import translate

from spanloom.operators.query_traces import build_query_references
from spanloom.sources.files import LOG_COMPRESSION
from spanloom.sources.readers import Inputs
from spanloom.sources.schemas import FLAG, LONG, TEXT, build_schema
from spanloom.sources.tables import ConcurrentModificationError, Table, find_table

_SOURCE_COLUMN = "span_folder"
_KEY_COLUMNS = ["named_id"]
_INDEX_SCHEMA = build_schema(
    named_id=TEXT,
    trace_id=TEXT,
    hostname=TEXT,
    start_time_us=LONG,
    query_id=TEXT,
    declared_id=TEXT,
    is_query=FLAG,
    span_folder=TEXT,
)
# Folder name characters that are not allowed in a partition value, and their replacements.
_RESERVED, _STAND_INS = "=/", "--"


class QueryIndex:
    """Query ID index stored under the root of the span store ``spans``."""

    def __init__(self, spans: Table):
        self._spans = spans
        root = f"{spans.root}/query_index"
        self.entries = Table(
            spans.spark,
            root,
            _INDEX_SCHEMA,
            [_SOURCE_COLUMN],
            _KEY_COLUMNS,
            LOG_COMPRESSION,
        )

    def update(self) -> None:
        """Index new folders and drop entries for replaced ones. No-op on a write conflict."""
        partitions = self.entries.partitions()
        active_folders = {
            _encode_folder_name(name): name for name in self._spans.current().folders
        }
        new_folders = [
            name for key, name in active_folders.items() if key not in partitions
        ]
        obsolete_folders = [
            name
            for key in partitions.keys() - active_folders.keys()
            for name in partitions[key]
        ]
        with suppress(ConcurrentModificationError):
            if new_folders:
                source_col = translate("folder", _RESERVED, _STAND_INS).alias(
                    _SOURCE_COLUMN
                )
                references_df = build_query_references(
                    self._spans.read_with_folder(new_folders), source_col
                )
                self.entries.replace(
                    self.entries.laid_out(references_df, _KEY_COLUMNS), obsolete_folders
                )
            elif obsolete_folders:
                self.entries.publish({}, obsolete_folders)

    def references(self, folders: Collection[str]) -> DataFrame:
        """Return :func:`build_query_references` rows for ``folders``, scanning unindexed ones."""
        partitions = self.entries.partitions()
        index_folders = [
            partitions[key][0]
            for key in map(_encode_folder_name, folders)
            if key in partitions
        ]
        unindexed_df = self._spans.read(
            [name for name in folders if _encode_folder_name(name) not in partitions]
        )
        return (
            self.entries.read(index_folders)
            .drop(_SOURCE_COLUMN)
            .unionByName(build_query_references(unindexed_df))
        )


def get_query_references(inputs: Inputs) -> DataFrame:
    """Return the query references in ``inputs.span_log``, using its index if it is a store."""
    if inputs.span_folders is None:
        return build_query_references(inputs.span_log)
    span_table = find_table(inputs.spark, inputs.path("span_log"))
    return QueryIndex(span_table).references(inputs.span_folders)


def _encode_folder_name(folder: str) -> str:
    return folder.translate(str.maketrans(_RESERVED, _STAND_INS))
