"""Array-based representation of a batch of complete span trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spanloom.operators.in_task import codes, assign_group_ids

NO_PARENT = -1


class Forest:
    """The deduplicated spans of a record batch, addressed by row index.

    The batch must be grouped by trace and span. The last row of each group is the version kept.
    """

    def __init__(self, batch: pa.RecordBatch):
        is_last_version = (
            np.diff(assign_group_ids(batch, ["trace_id", "span_key"]), append=-1) != 0
        )
        self.spans = spans = batch.filter(is_last_version)
        self.size = len(spans)
        self.key = spans["span_key"].to_numpy()
        self.start = spans["start_time_us"].to_numpy()
        self.finish = spans["finish_time_us"].to_numpy()
        self.busy = np.maximum(self.finish - self.start, 0)
        self.parent = self._find_parents()

        self.root = np.where(
            self.parent == NO_PARENT, np.arange(self.size), self.parent
        )
        self.depth = (self.parent != NO_PARENT).astype(np.int64)
        for _ in range(self.size.bit_length()):
            self.depth += self.depth[self.root]
            self.root = self.root[self.root]
        self.is_rooted = self.parent[self.root] == NO_PARENT

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Row indices grouped by depth, roots first. Spans in or below a cycle are excluded."""
        rows = np.flatnonzero(self.is_rooted)
        rows = rows[np.argsort(self.depth[rows], kind="stable")]
        return np.split(rows, np.flatnonzero(np.diff(self.depth[rows])) + 1)

    def columns(
        self, *names: str, rows: np.ndarray | None = None
    ) -> dict[str, pa.Array]:
        """Return the named input columns, optionally restricted to the given row indices."""
        selected = self.spans.select(names)
        return dict(
            zip(names, (selected if rows is None else selected.take(rows)).columns)
        )

    def sum_by_parent(
        self, children: np.ndarray, values: np.ndarray | int
    ) -> np.ndarray:
        """Sum ``values`` for the given child rows by parent, returning one total per span."""
        totals = np.zeros(self.size, dtype=np.int64)
        np.add.at(totals, self.parent[children], values)
        return totals

    def children(self) -> np.ndarray:
        """Return the row indices of spans that have a parent, excluding self-references."""
        return np.flatnonzero(
            (self.parent != NO_PARENT) & (self.parent != np.arange(self.size))
        )

    def clipped_children(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, overlap starts and overlap ends for children overlapping a parent."""
        rows = self.children()
        start = np.maximum(self.start[rows], self.start[self.parent[rows]])
        end = np.minimum(self.finish[rows], self.finish[self.parent[rows]])
        overlaps = end > start
        return rows[overlaps], start[overlaps], end[overlaps]

    def paths(
        self, labels: pa.Array, separator: str
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield each level's row indices and paths, built by joining labels from the root down.

        Only one level's paths are kept in memory, since their total size is quadratic in depth.
        """
        parent_level = self.levels[0]
        paths = labels.take(self.levels[0])
        yield parent_level, paths
        for rows in self.levels[1:]:
            parent_paths = paths.take(np.searchsorted(parent_level, self.parent[rows]))
            paths = pc.binary_join_element_wise(
                parent_paths, labels.take(rows), separator
            )
            parent_level = rows
            yield rows, paths

    def _find_parents(self) -> np.ndarray:
        parent_keys = self.spans["parent_key"]
        key_codes, unique_keys = codes(
            pa.concat_arrays([self.spans["span_key"], parent_keys.fill_null(0)])
        )
        span_codes, parent_codes = key_codes.reshape(2, -1) + assign_group_ids(
            self.spans, ["trace_id"]
        ) * len(unique_keys)
        parent_codes = pa.array(
            parent_codes, mask=parent_keys.is_null().to_numpy(zero_copy_only=False)
        )
        parent_indices = pc.index_in(parent_codes, value_set=pa.array(span_codes))
        return parent_indices.fill_null(NO_PARENT).to_numpy().astype(np.int64)
