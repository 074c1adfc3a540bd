"""Brute-force reference implementations of the graph queries, written from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from spanloom import conventions


@dataclass
class Node:
    trace_id: str
    span_id: int
    finish: int
    start: int
    parent_id: int
    name: str
    host: str
    thread: str
    children: list[Node] = field(default_factory=list)
    is_root: bool = False

    @property
    def key(self) -> tuple[str, int]:
        return self.trace_id, self.span_id

    @property
    def busy(self) -> int:
        return max(self.finish - self.start, 0)

    def clip(self, child: Node) -> tuple[int, int]:
        return max(child.start, self.start), min(child.finish, self.finish)

    def paths(self, ancestors: tuple[Node, ...] = ()) -> Iterator[tuple[Node, ...]]:
        yield (*ancestors, self)
        for child in self.children:
            yield from child.paths((*ancestors, self))


def build_nodes(log: Iterable[dict]) -> list[Node]:
    columns = (
        "finish_time_us",
        "start_time_us",
        "parent_span_id",
        "operation_name",
        "hostname",
    )
    versions_by_key = defaultdict(list)
    for row in log:
        thread = row["attribute"].get(conventions.THREAD_NUM, "")
        versions_by_key[row["trace_id"], row["span_id"]].append(
            (*(row[column] for column in columns), thread)
        )
    nodes = {
        key: Node(*key, *max(versions)) for key, versions in versions_by_key.items()
    }
    for node in nodes.values():
        parent = nodes.get((node.trace_id, node.parent_id)) if node.parent_id else None
        node.is_root = parent is None
        if parent is not None and parent is not node:
            parent.children.append(node)
    return list(nodes.values())


def _all_paths(nodes: list[Node]) -> list[tuple[Node, ...]]:
    return [path for node in nodes if node.is_root for path in node.paths()]


def span_tree(nodes: list[Node]) -> list[tuple]:
    tree_positions = {
        path[-1].key: (
            path[0].span_id,
            len(path) - 1,
            "/".join(str(span.span_id) for span in path),
            path[-1].start - path[0].start,
        )
        for path in _all_paths(nodes)
    }
    return [(*node.key, *tree_positions.get(node.key, [None] * 4)) for node in nodes]


def query_thread_usage(nodes: list[Node]) -> list[tuple]:
    busy_ticks_by_query = defaultdict(set)
    for *ancestors, node in _all_paths(nodes):
        query_spans = [
            span for span in ancestors if span.name == conventions.QUERY_OPERATION
        ]
        if node.thread and query_spans and query_spans[-1].host == node.host:
            for microsecond in range(node.start, node.finish):
                busy_ticks_by_query[*query_spans[-1].key, node.host].add(
                    (node.thread, microsecond)
                )
    usage = []
    for query_key, busy_ticks in busy_ticks_by_query.items():
        thread_times, concurrency = (
            Counter(column).values() for column in zip(*busy_ticks)
        )
        usage.append(
            (
                *query_key,
                len(thread_times),
                len(busy_ticks),
                max(thread_times),
                len(concurrency),
                max(concurrency),
            )
        )
    return usage


def flame_graph(nodes: list[Node]) -> list[tuple]:
    spans_by_stack = defaultdict(list)
    for path in _all_paths(nodes):
        spans_by_stack[";".join(span.name.replace(";", ":") for span in path)].append(
            path[-1]
        )
    return [
        (
            stack,
            stack.count(";"),
            len(spans),
            len({span.trace_id for span in spans}),
            sum(span.busy for span in spans),
            sum(
                max(span.busy - sum(child.busy for child in span.children), 0)
                for span in spans
            ),
        )
        for stack, spans in spans_by_stack.items()
    ]


def span_self_time(nodes: list[Node]) -> list[tuple]:
    result = []
    for node in nodes:
        covered_us = len(
            {tick for child in node.children for tick in range(*node.clip(child))}
        )
        result.append(
            (
                *node.key,
                node.name,
                len(node.children),
                node.busy,
                covered_us,
                node.busy - covered_us,
            )
        )
    return result


def critical_path(nodes: list[Node]) -> list[tuple]:
    def walk(node: Node, depth: int) -> Iterator[tuple]:
        child_intervals = [(*node.clip(child), child) for child in node.children]
        cursor, self_time = node.finish, node.busy
        while candidates := [
            interval
            for interval in child_intervals
            if interval[0] < interval[1] <= cursor
        ]:
            cursor, end, child = min(
                candidates, key=lambda interval: (-interval[1], interval[2].span_id)
            )
            self_time -= end - cursor
            yield from walk(child, depth + 1)
        yield (*node.key, node.name, depth, self_time)

    return [row for node in nodes if node.is_root for row in walk(node, 0)]


def critical_time_by_operation(nodes: list[Node]) -> list[tuple]:
    critical_time_by_span = {row[:2]: row[-1] for row in critical_path(nodes)}
    groups = defaultdict(list)
    for node in nodes:
        groups[node.name, node.host].append(critical_time_by_span.get(node.key))
    return [
        (
            *group_key,
            len(times),
            len(times) - times.count(None),
            sum(filter(None, times)),
        )
        for group_key, times in groups.items()
    ]


def subtree_totals(nodes: list[Node]) -> list[tuple]:
    result = []
    for query_span in [
        path[-1] for path in _all_paths(nodes) if path[-1].name == "query"
    ]:
        paths = list(query_span.paths())
        subtree = [path[-1] for path in paths]
        n_hosts = len({span.host for span in subtree})
        leaf_time = sum(span.busy for span in subtree if not span.children)
        last_finish = max(span.finish for span in subtree)
        result.append(
            (
                *query_span.key,
                len(subtree),
                n_hosts,
                max(map(len, paths)) - 1,
                leaf_time,
                last_finish,
            )
        )
    return result


def trace_shapes(nodes: list[Node]) -> list[tuple]:
    def canonicalize(node: Node) -> tuple:
        return node.name, tuple(sorted(map(canonicalize, node.children)))

    roots_by_shape = defaultdict(list)
    for root in [node for node in nodes if node.is_root]:
        roots_by_shape[canonicalize(root)].append(root)
    return [
        (
            *min(root.key for root in roots),
            len(roots),
            len(list(roots[0].paths())),
            sum(root.finish - root.start for root in roots),
        )
        for roots in roots_by_shape.values()
    ]


def correct_clock_skew(nodes: list[Node]) -> list[tuple]:
    offsets = defaultdict(int)
    for parent, child in [path[-2:] for path in _all_paths(nodes) if len(path) > 1]:
        start = parent.start + offsets[parent.key]
        finish = parent.finish + offsets[parent.key]
        if child.host == parent.host:
            offsets[child.key] = offsets[parent.key]
        elif child.start < start or child.finish > finish:
            slack = max(0, (finish - start) - (child.finish - child.start))
            offsets[child.key] = start + slack // 2 - child.start
    return [
        (
            *node.key,
            offsets[node.key],
            node.start + offsets[node.key],
            node.finish + offsets[node.key],
        )
        for node in nodes
    ]


def linked_trace_groups(log: list[dict], query_log: list[dict]) -> list[tuple]:
    edges = [
        (("query", row["query_id"]), ("query", row["initial_query_id"]))
        for row in query_log
    ]
    for row in log:
        for key in (conventions.QUERY_ID, conventions.INITIAL_QUERY_ID):
            edges.append(
                (
                    ("trace", row["trace_id"]),
                    ("query", dict(row["attribute"]).get(key, "")),
                )
            )
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src[1] and dst[1]:
            neighbours[src].add(dst)
            neighbours[dst].add(src)

    result = {}
    for trace_id in sorted({row["trace_id"] for row in log}):
        if trace_id not in result:
            component, frontier = set(), {("trace", trace_id)}
            while frontier:
                component |= frontier
                frontier = {
                    dst for vertex in frontier for dst in neighbours[vertex]
                } - component
            trace_ids = [
                vertex_id
                for vertex_type, vertex_id in component
                if vertex_type == "trace"
            ]
            result.update(
                {
                    vertex_id: (vertex_id, trace_id, len(trace_ids))
                    for vertex_id in trace_ids
                }
            )
    return list(result.values())
