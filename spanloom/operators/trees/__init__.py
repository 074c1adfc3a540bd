"""Operators that traverse span trees of arbitrary depth.

A root is a span with no parent, or whose parent is missing from the log. Rows that share a span id
are deduplicated, keeping the one with the latest finish time.

Each operator has two equivalent implementations. Trees that fit in one task are processed with
vectorized array operations after a single shuffle. Larger trees are processed with iterative joins,
in O(log n) iterations for n spans. ``tree_limit`` is the size threshold between the two.
"""

from spanloom.operators.trees.clock_skew import correct_clock_skew
from spanloom.operators.trees.critical import critical_path, critical_time_by_operation
from spanloom.operators.trees.hierarchy import flame_graph, span_tree
from spanloom.operators.trees.self_time import span_self_time
from spanloom.operators.trees.shapes import trace_shapes
from spanloom.operators.trees.subtrees import subtree_totals
from spanloom.operators.trees.threads import query_thread_usage

__all__ = [
    "correct_clock_skew",
    "critical_path",
    "critical_time_by_operation",
    "flame_graph",
    "query_thread_usage",
    "span_self_time",
    "span_tree",
    "subtree_totals",
    "trace_shapes",
]
