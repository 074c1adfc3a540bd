"""Infer each host's HTML template from token equivalence classes and extract page content.

This follows Arasu and Garcia-Molina ("Extracting Structured Data from Web Pages", 2003). Tokens
generated by the same part of a template occur equally often on every page, so they share an
occurrence vector.

1. Aggregate each token's occurrence vector over its host's pages into a signature, and group tokens
   with equal signatures into a class. Classes with low support or no markup are treated as content.
2. Validate class ordering and nesting on every page, and drop misplaced tokens from their classes.
3. Nest the valid classes into a template, and compute the weights of its slots across all pages.
4. Extract each page's main text from its highest-weighted slot, excluding template boilerplate.

Every step is an aggregation or a per-page operation, so no task ever holds all pages of a host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    map_from_entries,
    min_by,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from spanloom.llm.common.documents import long_id, valid_text
from spanloom.llm.common.ragged import Ragged
from spanloom.llm.common.staging import stage_and_clean_up, stage
from spanloom.llm.common.tasks import map_tasks, rebatch_by_size
from spanloom.llm.html.parsing import TEXT, Outline, parse
from spanloom.llm.html.slots import (
    FilledTemplate,
    TokenRole,
    Template,
    find_misplaced_keys,
)
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import broadcast_if_small, skew_aware_join

_OUTLINE_FIELDS = {"keys": "long", "kinds": "byte", "parents": "int", "prose": "int"}
# Drop a token from its class if it is misplaced on more than this fraction of its pages.
_MAX_MISPLACED_SHARE = 0.2


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its ``tokens`` and ``slots`` weights.

    A class must occur on at least ``min_pages`` distinct pages and ``min_share`` of its host's
    pages, which caps a template at ``1 / min_share`` times the average page's token count. Each
    token records its class, its rank within the class, and the enclosing ``parent_class``. Pages
    with identical tokens are deduplicated, and pages with no host or no text are ignored.
    """

    def build_templates() -> DataFrame:
        outlines = stage(_parse_outlines(pages))
        classes = stage(_find_frequent_classes(outlines, min_pages, min_share))
        templates = stage(
            _collect_tokens_by_host(
                _assign_parent_classes(_filter_valid_classes(classes, outlines))
            )
        )
        return templates.join(
            _compute_slot_weights(outlines, templates), "host", "left"
        ).drop("needed")

    return stage_and_clean_up(pages.sparkSession, build_templates)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. ``templates`` defaults to those inferred from ``pages``.

    A page without a template (e.g. its URL is null or its host has too few pages) is split into
    slots using its own markup. Ties in slot weight go to the first slot. Null or empty HTML and
    pages without an article produce empty text. Duplicate rows and rows without an id are
    processed normally, extra columns are ignored, and empty input produces empty output.

    If a layout is too rare to be in the template, its slot weights are computed from the page
    itself. Its article is kept, including any boilerplate or inserts specific to that layout.
    """

    def extract(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches, "html"):
            weights = (dict(slots or ()) for slots in chunk["slots"].to_pylist())
            texts = [
                FilledTemplate(parse(html), template).main_text(slots)
                for html, template, slots in zip(
                    chunk["html"].to_pylist(), _iter_templates(chunk), weights
                )
            ]
            yield {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    templates = infer_templates(pages) if templates is None else templates
    pages_with_host = pages.select(
        long_id("page_id"), col("url").cast("string"), _host(), valid_text("html")
    )
    return map_tasks(
        skew_aware_join(
            pages_with_host, broadcast_if_small(templates), ["host"], "left"
        ),
        extract,
        "page_id long, url string, text string",
    )


def _host() -> Column:
    """Return the lowercase host of ``url``, or an empty string if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)"
    return coalesce(regexp_extract(lower("url"), pattern, 1), lit("")).alias("host")


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse pages into outlines (tokens without their text), deduplicated per host."""

    def parse_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches, "html"):
            outlines = [parse(html) for html in chunk["html"].to_pylist()]
            columns = {
                name: [getattr(outline, name) for outline in outlines]
                for name in _OUTLINE_FIELDS
            }
            yield {"host": chunk["host"], **columns}

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _OUTLINE_FIELDS.items()
    )
    pages_with_host = pages.select(_host(), valid_text("html")).filter("host <> ''")
    return (
        map_tasks(pages_with_host, parse_batches, f"host string, {schema}")
        .filter(array_max("kinds") >= TEXT)
        .distinct()
        .withColumn("page", xxhash64(*_OUTLINE_FIELDS))
    )


def _find_frequent_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return one row per token for classes that meet the minimum support and contain markup."""

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            keys, kinds, parents = (
                Ragged.from_arrow(batch[name]) for name in ("keys", "kinds", "parents")
            )
            row_indices = keys.owners
            tokens = pa.table(
                {
                    "row": row_indices,
                    "key": keys.values,
                    "parent": keys.values[keys.offsets[row_indices] + parents.values],
                    "is_text": kinds.values >= TEXT,
                    "place": keys.places,
                }
            )
            counts = tokens.group_by(
                ["row", "key", "parent", "is_text"], use_threads=False
            )
            counts = counts.aggregate(
                [("place", "min"), ("place", "count")]
            ).combine_chunks()
            for chunk in counts.to_batches():
                page_columns = {
                    name: batch[name].take(chunk["row"]) for name in ("host", "page")
                }
                yield {**page_columns, **dict(zip(chunk.column_names, chunk.columns))}

    occurrences = map_tasks(
        outlines.drop("prose"),
        count_tokens,
        "host string, page long, key long, parent long, is_text boolean, "
        "place_min long, place_count long",
    )
    signatures = occurrences.groupBy("host", "key", "parent", "is_text").agg(
        bit_xor(xxhash64("page", "place_count")).alias("class_id"),
        count("*").alias("support"),
        (F.min("place_count") == F.max("place_count")).alias("is_fixed"),
        F.sum("place_min").alias("lateness"),
    )
    page_counts = outlines.groupBy("host").agg(count("*").alias("n_pages"))
    class_window = Window.partitionBy("host", "class_id")
    return (
        skew_aware_join(
            signatures.filter(col("support") >= min_pages), page_counts, ["host"]
        )
        .withColumn("needed", greatest(lit(min_pages), col("n_pages") * min_share))
        .filter("support >= needed")
        .withColumns(
            {
                "rank": row_number().over(class_window.orderBy("lateness", "key")),
                "has_markup": bool_or(~col("is_text")).over(class_window),
                "is_wording": col("is_text") & (2 * col("support") > col("n_pages")),
            }
        )
        .filter("has_markup")
    )


def _filter_valid_classes(classes: DataFrame, outlines: DataFrame) -> DataFrame:
    def validate_pages(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            pages = zip(
                Ragged.from_arrow(batch["keys"]).split(), _iter_templates(batch)
            )
            misplaced = [
                list(find_misplaced_keys(keys.tolist(), template))
                for keys, template in pages
            ]
            yield {"host": batch["host"], "keys": misplaced}

    candidates = broadcast_if_small(_collect_tokens_by_host(classes))
    violations = map_tasks(
        skew_aware_join(outlines.select("host", "keys"), candidates, ["host"]),
        validate_pages,
        "host string, keys array<long>",
    )
    violation_counts = (
        violations.select("host", explode("keys").alias("key"))
        .groupBy("host", "key")
        .count()
    )
    return classes.join(violation_counts, ["host", "key"], "left").filter(
        zeroifnull("count") <= col("support") * _MAX_MISPLACED_SHARE
    )


def _assign_parent_classes(classes: DataFrame) -> DataFrame:
    """Add ``parent_class``, the class of the element enclosing each class's first token.

    The value is null for the outermost class.
    """
    classes = stage(classes)
    parents = classes.selectExpr("host", "key AS parent", "class_id AS outer_class")
    first_parent = min_by("outer_class", "rank").over(
        Window.partitionBy("host", "class_id")
    )
    return classes.join(parents, ["host", "parent"], "left").withColumn(
        "parent_class", nullif(first_parent, col("class_id"))
    )


def _collect_tokens_by_host(classes: DataFrame) -> DataFrame:
    field_names = (
        "key",
        "class_id",
        "rank",
        "support",
        "is_fixed",
        "is_wording",
        "parent_class",
    )
    token = struct(*(name for name in field_names if name in classes.columns))
    return classes.groupBy("host", "needed").agg(
        sort_array(collect_list(token)).alias("tokens")
    )


def _compute_slot_weights(outlines: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the mean weight of each slot that meets the minimum support, per host."""

    def compute_page_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = zip(
                *(Ragged.from_arrow(batch[name]).split() for name in _OUTLINE_FIELDS)
            )
            pages = (Outline(*(values.tolist() for values in row)) for row in rows)
            weights = [
                list(FilledTemplate(outline, template).slot_weights().items())
                for outline, template in zip(pages, _iter_templates(batch))
            ]
            yield {"host": batch["host"], "needed": batch["needed"], "weights": weights}

    page_weights = map_tasks(
        skew_aware_join(outlines, broadcast_if_small(templates), ["host"]),
        compute_page_weights,
        "host string, needed double, weights map<long, double>",
    )
    return (
        page_weights.select(
            "host", "needed", explode("weights").alias("slot", "weight")
        )
        .groupBy("host", "needed", "slot")
        .agg(F.round(avg("weight"), 3).alias("weight"), count("*").alias("support"))
        .filter("support >= needed")
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("slot", "weight"))).alias("slots"))
    )


def _iter_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    """Yield each row's template, deserializing it only once per host."""
    cache: dict[str, Template] = {}
    for row_index, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            cache[host] = {
                token["key"]: TokenRole(
                    *(token[name] for name in TokenRole.__match_args__)
                )
                for token in batch["tokens"][row_index].as_py() or ()
            }
        yield cache[host]
