"""Mix sources to target weights using only DataFrame operations.

Each source is repeated for as many full epochs as fit in its token budget. To fill the remainder,
its documents are ordered by a seeded hash and truncated where their cumulative size reaches the
budget exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spanloom.llm.common.documents import (
    long_id,
    null_safe_key,
    deduplicate_by_id,
    unpack_with_text,
)
from spanloom.llm.common.relations import prefix_sums
from spanloom.llm.common.staging import stage
from spanloom.llm.common.words import first_words, word_count
from spanloom.operators.skew import broadcast_if_small, skew_aware_join

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the tokens to sample per document for a mix ``budget_ratio`` times the corpus size.

    ``weights`` maps each ``source`` to its weight; unlisted sources get 0. A sequence of weights
    is assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    ``size`` is a document's token count and defaults to its word count.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (tokens
    sampled from the document, including repeats) and ``source``. For each source, ``taken`` sums to
    the rounded target, so at most one of its documents is truncated.

    Null texts have size 0 and are never sampled. A null source is treated as a separate source.
    Hash ties are broken by id, and ids are handled as in :func:`deduplicate_by_id`. Empty input
    returns an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_ratio, max_epochs) < 0:
        raise ValueError(
            "there must be weights, and no weight, budget or epoch count below 0"
        )

    size = (
        word_count(col("text")) if size is None else greatest(size, lit(0)).cast("long")
    )
    doc_sizes = stage(
        deduplicate_by_id(documents).select(
            long_id(),
            col("source").cast("string").alias("source"),
            null_safe_key(col("source")).alias("source_key"),
            size.alias("size"),
        )
    )
    sources = stage(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    )
    targets = _targets(
        _assign_source_weights(sources, weights), budget_ratio, max_epochs
    )
    ordered = prefix_sums(
        doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id")),
        ["source_key"],
        ["draw", "doc_id"],
        before="size",
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = call_function("div", budget, epoch_size)
    remainder_tokens = greatest(
        lit(0), least("size", budget % epoch_size - col("before"))
    )
    return skew_aware_join(ordered, broadcast_if_small(targets), ["source_key"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (full_epochs * col("size") + remainder_tokens).alias("taken"),
        "source",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus from a plan sized in words, preserving the columns of ``documents``.

    A document appears once per epoch in which it is sampled, always with its original id. The copy
    that exhausts a source's budget is truncated after the last word that fits.
    """
    sampled = broadcast_if_small(
        plan.filter("taken > 0").select("doc_id", "size", "taken")
    )
    packed = deduplicate_by_id(documents).select(long_id(), struct("*").alias("row"))
    words_left = explode(sequence("taken", lit(1).cast("long"), -col("size")))
    copies = packed.join(sampled, "doc_id").select(
        "row", "size", words_left.alias("words_left")
    )
    is_truncated = col("words_left") < col("size")
    text = col("row.text")
    output_text = when(is_truncated, first_words(text, col("words_left"))).otherwise(
        text
    )
    return unpack_with_text(
        copies.select("row", output_text.alias("text"), is_truncated.alias("changed")),
        documents,
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = map_from_arrays(
            array(*(null_safe_key(lit(source)) for source in weights)),
            lit([float(weight) for weight in weights.values()]),
        )
        return sources.withColumn("weight", zeroifnull(weight_map[col("source_key")]))
    ranked = prefix_sums(
        sources.withColumn("one", lit(1)), [], ["source_key"], place="one"
    )
    round_robin_weight = lit([float(weight) for weight in weights])[
        col("place") % len(weights)
    ]
    return stage(ranked.select(*sources.columns, round_robin_weight.alias("weight")))


def _targets(sources: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by water-filling, giving each source ``min(cap, level * weight)``.

    Sources reach their caps in order of ``cap / weight``. Each source gives a candidate level,
    computed by assuming that only the sources before it are capped. That assumption can only
    overestimate the total allocated at a given level, so the correct level is the largest
    candidate. This avoids iteration regardless of the number of sources.
    """
    with_caps = sources.withColumn("cap", col("source_size") * float(max_epochs))
    budget = budget_ratio * sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    active = with_caps.filter("weight > 0").withColumn(
        "order", -col("cap") / col("weight")
    )
    total_cap = active.agg(zeroifnull(F.sum("cap"))).first()[0]

    cumulative = prefix_sums(
        active, [], ["order", "source_key"], caps="cap", weights="weight"
    )
    saturated_total = total_cap - col("caps") - col("cap")
    candidate_level = (budget - saturated_total) / (col("weights") + col("weight"))
    level = cumulative.agg(zeroifnull(F.max(candidate_level))).first()[0]
    return with_caps.select(
        "source_key", "source_size", least("cap", col("weight") * level).alias("target")
    )
