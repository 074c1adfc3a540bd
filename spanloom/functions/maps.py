"""Column expressions for string-to-string attribute maps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    exists,
    lit,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_values,
    sort_array,
    transform,
    when,
)

from spanloom.functions import ColumnOrName, as_column


def get_or_empty(attributes: ColumnOrName, key: str) -> Column:
    """Return the value for ``key``, or '' if it is missing or null."""
    return coalesce(as_column(attributes)[key], lit(""))


def with_entries(
    attributes: ColumnOrName, entries: Mapping[str, ColumnOrName]
) -> Column:
    """Merge ``entries`` into the map, overwriting existing keys."""
    has_conflict = reduce(or_, (map_contains_key(attributes, key) for key in entries))
    filtered_map = map_filter(attributes, lambda key, _: ~key.isin(*entries))
    base_map = when(has_conflict, filtered_map).otherwise(as_column(attributes))
    entry_cols = [col for key, value in entries.items() for col in (lit(key), value)]
    return map_concat(base_map, create_map(*entry_cols))


def as_tags(attributes: ColumnOrName) -> Column:
    """Convert a map to the trace viewer tag format: ``{key, value}`` maps sorted by key."""
    return transform(
        sort_array(map_entries(attributes)),
        lambda entry: create_map(
            lit("key"), entry["key"], lit("value"), entry["value"]
        ),
    )


def has_null_value(attributes: ColumnOrName) -> Column:
    """Return whether the map contains a null value."""
    return exists(map_values(attributes), lambda value: value.isNull())
