"""Exact Jaccard self-join on word shingles using a token-group matrix.

The matrix follows Li, Yu and Koudas ("LES3", 2021); a token is the 64-bit hash of a shingle.

1. Deduplicate documents with identical sets into classes, and prune sets that cannot have a match.
2. Partition the rest into groups: a set joins the group of a central leader set if the two match.
3. Build the matrix, which stores each group's union of tokens as one row per token and group.
4. Join each set's tokens with the matrix to bound its overlap with every member of a group.
5. Verify only the groups whose bound allows a match, comparing member by member in tiles.

No step introduces false negatives. A group is connected by construction, so computing connected
components never compares its members with each other, however many near-duplicates it contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spanloom.llm.common.documents import long_id, deduplicate_by_id, text_bytes
from spanloom.llm.common.ragged import Ragged, run_offsets
from spanloom.llm.common.relations import lookup_by_hash, filter_duplicate_keys
from spanloom.llm.common.staging import stage_and_clean_up, stage
from spanloom.llm.common.tasks import rebatch_by_group, map_tasks, rebatch_by_size
from spanloom.llm.shingles import intersection_sizes, shingle_sets
from spanloom.operators.components import connected_components
from spanloom.operators.in_task import Batches, Columns
from spanloom.operators.skew import broadcast_if_small, skew_aware_join

# Prefix extensions, in percent. The first applies to all documents, so that a single shared line
# does not pass the filter; the second to the remaining sets, so a shared passage does not either.
_FIRST_MARGIN, _SECOND_MARGIN = 50, 150
_LEADER_VOTES = 5
# Per-set overhead added to the token count when sizing tiles, which caps the tiny sets per tile.
_SET_WEIGHT = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents match if the Jaccard index of their ``shingle_words``-grams is at least ``threshold``.
    The other settings affect only performance, never the result. A token in at most ``rare_groups``
    groups is always looked up, and each side of a tile holds about ``tile_tokens`` tokens.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rare_groups: int = 8
    tile_tokens: int = 200_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def links(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap match, for integer columns or arrays."""
        union = size + other_size - overlap
        return overlap * self.ratio.denominator >= union * self.ratio.numerator

    def suffices(self, overlap, size):
        """Return whether this overlap is large enough for a set of this size to have any match."""
        return self.links(overlap, size, overlap)

    def prefix(self, sizes: np.ndarray, margin: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's prefix length and the minimum prefix overlap required for a match.

        A set has at most ``size - min_overlap`` tokens that a matching set lacks. Extended by ``n``
        tokens, its prefix in hash order contains the first ``n`` tokens the two have in common.
        """

        def min_overlap(sizes: np.ndarray) -> np.ndarray:
            return -(-sizes * self.ratio.numerator // self.ratio.denominator)

        def extension_length(sizes: np.ndarray) -> np.ndarray:
            overlap = min_overlap(sizes)
            return np.minimum(overlap, 1 + (sizes - overlap) * margin // 100)

        min_match_size = min_overlap(sizes)
        return sizes - min_match_size + extension_length(sizes), extension_length(
            min_match_size
        )


def similarity_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` and ``class_id``.

    ``component_id`` is the minimum id in the connected component, and ``class_id`` is the minimum
    id with an identical shingle set. Words are split on ASCII whitespace, with A to Z lowercased.
    A text with too few words forms a single shingle; a null text or one with no words matches
    nothing. Ids are handled as in :func:`deduplicate_by_id`, extra columns are ignored, and empty
    input produces empty output.
    """
    return stage_and_clean_up(
        documents.sparkSession,
        lambda: _compute_components(deduplicate_by_id(documents), similarity),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Edge cases are handled as in :func:`similarity_components`, so all texts without words are kept.
    """
    documents = deduplicate_by_id(documents)
    components = stage_and_clean_up(
        documents.sparkSession, lambda: _compute_components(documents, similarity)
    )
    duplicates = broadcast_if_small(
        components.filter("doc_id <> component_id").select("doc_id")
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching class pairs (``class_id`` < ``other_id``) and each document's class.

    Unlike components, the output can be quadratic in the size of a near-duplicate cluster. Edge
    cases are handled as in :func:`similarity_components`.
    """
    classes, sets = _build_classes_and_groups(deduplicate_by_id(documents), similarity)
    multi_member_groups = sets.filter("doc_id <> group").select("group").distinct()
    intra_group_candidates = skew_aware_join(
        sets.select("doc_id", "group"), multi_member_groups, ["group"], "left_semi"
    )
    candidates = _find_candidate_groups(sets, similarity).unionByName(
        intra_group_candidates
    )
    matches = _verify_candidates(sets, candidates, similarity).select(
        "doc_id", explode("partners").alias("partner")
    )
    pairs = matches.filter("doc_id <> partner").selectExpr(
        "least(doc_id, partner) AS class_id", "greatest(doc_id, partner) AS other_id"
    )
    return pairs.distinct(), classes


def count_links(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each document's ``class_id`` and ``n_links`` from :func:`find_similar_pairs` output.

    A document matches its exact duplicates and every document in a matching class. Counts are
    aggregated by class, so duplicates are never expanded into pairs. A document with no words or
    no matches gets 0.
    """
    class_sizes = classes.groupBy("class_id").agg(count("*").alias("copies"))
    symmetric_pairs = pairs.union(pairs.select("other_id", "class_id"))
    link_counts = (
        skew_aware_join(
            symmetric_pairs,
            class_sizes.withColumnRenamed("class_id", "other_id"),
            ["other_id"],
        )
        .select("class_id", "copies")
        .union(class_sizes.selectExpr("class_id", "copies - 1"))
        .groupBy("class_id")
        .agg(F.sum("copies").alias("n_links"))
    )
    return skew_aware_join(classes, link_counts, ["class_id"]).select(
        "doc_id", "class_id", "n_links"
    )


def _compute_components(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    classes, sets = _build_classes_and_groups(documents, similarity)
    matches = _verify_candidates(
        sets, _find_candidate_groups(sets, similarity), similarity
    )
    edges = sets.select("doc_id", "group").unionByName(
        matches.select("doc_id", "group")
    )
    labels = stage(
        connected_components(edges.filter("doc_id <> group").toDF("one", "other"))
    )
    min_ids = labels.groupBy("label").agg(F.min("node").alias("component_id"))
    components = skew_aware_join(labels, min_ids, ["label"]).selectExpr(
        "node AS class_id", "component_id"
    )
    return skew_aware_join(classes, components, ["class_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "class_id").alias("component_id"),
        "class_id",
    )


def _build_classes_and_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class, and the ``tokens`` and ``group`` of each candidate class."""
    texts = documents.select(long_id(), text_bytes())
    sketches = stage(
        map_tasks(
            texts,
            partial(_compute_sketches, similarity=similarity),
            "doc_id long, n_shingles long, digest binary, prefix array<long>, needed long",
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    by_digest = non_empty.groupBy("digest")
    distinct_sets = stage(
        by_digest.agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
    )
    classes = (
        skew_aware_join(non_empty, distinct_sets, ["digest"])
        .select("doc_id", "n_shingles", "class_id")
        .union(
            sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id")
        )
    )
    representatives = non_empty.join(
        broadcast_if_small(distinct_sets.selectExpr("class_id AS doc_id", "copies")),
        "doc_id",
    )
    leaders = _propose_leaders(stage(_apply_prefix_filter(representatives)))
    return classes, _form_groups(texts, leaders, similarity)


def _compute_sketches(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield each set's size, digest, prefix and minimum prefix overlap for a match (``needed``)."""
    for chunk in rebatch_by_size(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        sizes = np.array([len(tokens) for tokens in sets])
        prefix_lengths, min_overlaps = similarity.prefix(sizes, _FIRST_MARGIN)
        prefixes = np.concatenate(
            [tokens[:length] for tokens, length in zip(sets, prefix_lengths)]
        )
        yield {
            "doc_id": chunk["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            "prefix": Ragged.from_lengths(prefixes, prefix_lengths).to_lists(),
            "needed": min_overlaps,
        }


def _apply_prefix_filter(sketches: DataFrame) -> DataFrame:
    """Keep sets with enough shared prefix tokens, returning the first few and a ``centrality``."""
    set_columns = ["doc_id", "copies", "needed", "length"]
    tokens = sketches.withColumn("length", F.size("prefix")).select(
        *set_columns, explode("prefix").alias("token")
    )
    shared_tokens = sort_array(collect_list("token"))
    return (
        filter_duplicate_keys(tokens, "token")
        .groupBy(*set_columns)
        .agg(
            shared_tokens.alias("shared"),
            F.sum(1 - 1 / col("occurrences")).alias("commonness"),
        )
        .filter(F.size("shared") >= col("needed"))
        .select(
            "doc_id",
            F.slice("shared", 1, _LEADER_VOTES).alias("shared"),
            struct(
                F.round(col("commonness") / col("length"), 2).alias("share"),
                "copies",
                bitwise_not("doc_id").alias("earliness"),
            ).alias("centrality"),
        )
    )


def _propose_leaders(candidates: DataFrame) -> DataFrame:
    """Propose a leader for each set by plurality vote.

    Each of the set's first shared tokens votes for the most central set containing that token.
    """
    votes = candidates.select("doc_id", "centrality", explode("shared").alias("token"))
    token_leaders = votes.groupBy("token").agg(
        max_by("doc_id", "centrality").alias("leader")
    )
    return (
        skew_aware_join(votes.drop("centrality"), token_leaders, ["token"])
        .groupBy("doc_id")
        .agg(mode("leader", deterministic=True).alias("leader"))
    )


def _form_groups(
    texts: DataFrame, leaders: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each full token set to its proposed leader's group if they match, else to its own."""

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for chunk in rebatch_by_size(batches):
            sets = shingle_sets(chunk["text"], similarity.shingle_words)
            sizes = np.array([len(tokens) for tokens in sets])
            prefix_lengths, min_overlaps = similarity.prefix(sizes, _SECOND_MARGIN)
            yield {
                "doc_id": chunk["doc_id"],
                "leader": chunk["leader"],
                "size": sizes,
                "length": prefix_lengths,
                "needed": min_overlaps,
                "tokens": Ragged.from_lengths(np.concatenate(sets), sizes).to_lists(),
            }

    def assign_groups() -> DataFrame:
        candidate_texts = texts.join(broadcast_if_small(leaders), "doc_id")
        schema = "doc_id long, leader long, size long, length int, needed long, tokens array<long>"
        sets = stage(map_tasks(candidate_texts, tokenize, schema))
        followers = sets.filter("leader <> doc_id")
        leader_sets = sets.selectExpr(
            "doc_id AS leader", "size AS led_size", "tokens AS led_tokens"
        )
        leader_sets = leader_sets.join(
            broadcast_if_small(followers.select("leader").distinct()), "leader"
        )

        overlap = F.size(array_intersect("tokens", "led_tokens")).cast("long")
        matches_leader = similarity.links(col("overlap"), col("size"), col("led_size"))
        return (
            skew_aware_join(followers, leader_sets, ["leader"])
            .withColumn("overlap", overlap)
            .withColumn(
                "leader", when(matches_leader, col("leader")).otherwise(col("doc_id"))
            )
            .select(sets.columns)
            .union(sets.filter("leader = doc_id"))
            .withColumnRenamed("leader", "group")
        )

    return stage_and_clean_up(texts.sparkSession, assign_groups)


def _find_cross_group_tokens(sets: DataFrame, tokens: Column) -> DataFrame:
    """Return one row for each ``token`` of a set that also occurs in another group."""
    postings = sets.select("doc_id", "group", explode(tokens).alias("token"))
    cross_group_tokens = (
        postings.groupBy("token")
        .agg((F.min("group") < F.max("group")).alias("crosses"))
        .filter("crosses")
    )
    return lookup_by_hash(
        postings.drop("group"), cross_group_tokens, "token", "left_semi"
    )


def _filter_by_cross_group_overlap(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-group tokens of each set that has enough of them for a match.

    ``reach`` is the number of such tokens, and ``standing`` orders groups by ascending size.
    Prefixes are compared first, which avoids shuffling the full token list of most sets.
    """
    prefix_counts = (
        _find_cross_group_tokens(sets, F.slice("tokens", 1, "length"))
        .groupBy("doc_id")
        .count()
    )
    candidate_ids = stage(
        prefix_counts.join(sets, "doc_id").filter("count >= needed").select("doc_id")
    )
    cross_group_sets = (
        _find_cross_group_tokens(
            sets.join(broadcast_if_small(candidate_ids), "doc_id"), col("tokens")
        )
        .groupBy("doc_id")
        .agg(collect_list("token").alias("tokens"), count("*").alias("reach"))
        .join(sets.select("doc_id", "group", "size"), "doc_id")
        .filter(similarity.suffices(col("reach"), col("size")))
    )
    group_sort_keys = sets.groupBy("group").agg(
        struct(count("*").alias("members"), "group").alias("standing")
    )
    staged = stage(skew_aware_join(cross_group_sets, group_sort_keys, ["group"]))
    return staged.withColumn("token", explode("tokens")).drop("tokens")


def _find_candidate_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the groups of higher ``standing`` whose overlap bound allows a match.

    Rare tokens are looked up, and count toward the bound if the group's union contains them.
    Frequent tokens always count. They are looked up, rarest first, only while one could still be
    the first token shared with a matching set; this prevents a common phrase from generating
    candidate pairs for every document that contains it.
    """
    postings = _filter_by_cross_group_overlap(sets, similarity)
    matrix = stage(
        postings.groupBy("token", col("standing").alias("target")).agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
    )
    token_stats = matrix.groupBy("token").agg(
        count("*").alias("n_groups"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("target").alias("target"),
    )

    def can_match(overlap: Column) -> Column:
        overlap = least(overlap, "most_reach")
        size = col("size")
        return similarity.links(overlap, size, greatest("least_size", overlap))

    is_higher_ranked = col("target") > col("standing")
    is_rare = col("n_groups") <= similarity.rare_groups
    set_window = Window.partitionBy("doc_id")
    probes = (
        skew_aware_join(postings, token_stats, ["token"])
        .filter(is_higher_ranked & can_match(col("reach")))
        .withColumns(
            {
                "reach": count("*").over(set_window),
                "n_frequent": count_if(~is_rare).over(set_window),
                "n_left": row_number().over(
                    set_window.orderBy(desc("n_groups"), "token")
                ),
            }
        )
        .withColumn("at_most", when(is_rare, col("reach")).otherwise(col("n_left")))
        .filter(can_match(col("at_most")))
        .select(
            "token", "doc_id", "size", "standing", "n_groups", "n_frequent", "at_most"
        )
    )
    return (
        skew_aware_join(probes, matrix, ["token"])
        .filter(is_higher_ranked & can_match(col("at_most")))
        .groupBy("doc_id", "size", "n_frequent", col("target.group").alias("group"))
        .agg(
            count_if(is_rare).alias("n_rare"),
            F.min("least_size").alias("least_size"),
            F.max("most_reach").alias("most_reach"),
        )
        .filter(can_match(col("n_rare") + col("n_frequent")))
        .select("doc_id", "group")
    )


def _verify_candidates(
    sets: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each query set with its candidate ``group`` and list the matches in ``partners``.

    A group's members and its query sets are each hash-partitioned into buckets. A tile pairs one
    bucket from each side, so neither a large group nor a heavily queried one lands in a single task.
    """
    queries = skew_aware_join(
        broadcast_if_small(candidates), sets.drop("group"), ["doc_id"]
    )
    n_parts = ceil(F.sum(col("size") + _SET_WEIGHT) / similarity.tile_tokens)
    member_parts, query_parts = (
        df.groupBy("group").agg(least(n_parts, count("*")).alias(name))
        for df, name in ((sets, "member_parts"), (queries, "query_parts"))
    )
    grid = broadcast_if_small(member_parts.join(query_parts, "group"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            skew_aware_join(df, grid, ["group"])
            .withColumn(side, pmod(xxhash64("doc_id"), col(f"{side}_parts")))
            .withColumn(
                other_side, explode(sequence(lit(0), col(f"{other_side}_parts") - 1))
            )
            .select("group", "member", "query", "doc_id", "tokens")
            .withColumn("is_query", lit(side == "query"))
        )

    tiles = assign_tiles(sets, "member", "query").unionByName(
        assign_tiles(queries, "query", "member")
    )
    tiles = tiles.withColumn("tile", xxhash64("group", "member", "query"))
    return map_tasks(
        tiles.repartition("tile").sortWithinPartitions("tile", "group", "is_query"),
        partial(_compare_tiles, similarity=similarity),
        "doc_id long, group long, partners array<long>",
    )


def _compare_tiles(batches: Batches, similarity: SimilarityConfig) -> Iterator[Columns]:
    for chunk in rebatch_by_group(batches, "tile"):
        bounds = np.union1d(
            *(run_offsets(chunk[key].to_numpy()) for key in ("tile", "group"))
        )
        matches = []
        for start, end in zip(bounds, bounds[1:]):
            tile = chunk[start:end]
            n_members = len(tile) - pc.sum(tile["is_query"]).as_py()
            sides = tile["tokens"][n_members:], tile["tokens"][:n_members]
            queries, members = map(Ragged.from_arrow, sides)
            is_match = similarity.links(
                intersection_sizes(queries, members),
                queries.lengths[:, None],
                members.lengths,
            )
            ids = tile["doc_id"].to_numpy()
            group = tile["group"][0].as_py()
            for row in np.flatnonzero(is_match.any(axis=1)):
                matches.append(
                    (ids[n_members + row], group, ids[:n_members][is_match[row]])
                )
        if matches:
            yield dict(zip(("doc_id", "group", "partners"), zip(*matches)))
