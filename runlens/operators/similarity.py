"""Cluster items into connected components using an exact Jaccard similarity join on token sets.

Comparing all items that share a token would be quadratic in token frequency. Three
optimizations avoid that without changing the result:

* Equivalent items, which have the same set size and differ only in tokens unique to each, are
  compared through one representative (the ``twin`` column).
* Prefix filtering: with tokens sorted rarest first, similar sets must share a token in their
  prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
* Items already in the same component need no comparison. If there are still many candidates,
  each item is first compared with a few hubs, which connects large components in linear time.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.numbers import sum_or_zero, widen_integer
from runlens.operators.components import connected_components, relabel
from runlens.operators.frames import lookup, union_by_name
from runlens.operators.keys import top_n_per_key
from runlens.operators.timeline import Timeline, row_number
from runlens.scratch import ScratchDir
from runlens.session import get_shuffle_partitions

_HUBS_PER_TOKEN = 3
_CANDIDATES_PER_POSTING = 16
_ANCHORS_PER_SLICE = 256


def group_by_similarity(
    members: DataFrame, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return each ``item`` with the ``size`` of its token set and its connected ``component``.

    ``members`` contains non-null (item, token) pairs. Two items share an edge if the Jaccard
    similarity of their token sets is at least ``threshold``.
    """
    scratch = ScratchDir(members.sparkSession)
    members = scratch.keep(members.select("item", "token").distinct())
    token_counts = members.groupBy("token").agg(F.count("*").alias("items"))
    members = scratch.keep(lookup(members, token_counts, ["token"]))
    items = scratch.keep(_find_equivalent_items(members))

    representatives = items.filter(F.col("item") == F.col("twin")).select(
        "item", "size", "shared"
    )
    shared_tokens = lookup(
        members.filter(F.col("items") > 1), representatives, ["item"], "inner"
    )
    prefixes = scratch.keep(_get_prefix_tokens(shared_tokens, members, threshold))

    edges = []
    if _is_crowded(prefixes):
        edges.append(
            scratch.keep(_verify(_build_hub_pairs(prefixes), members, threshold))
        )
        prefixes = scratch.keep(
            relabel(prefixes, "component", connected_components(edges[0]))
        )
    edges.append(_verify(_build_candidate_pairs(prefixes), members, threshold))
    labels = connected_components(union_by_name(edges)).withColumnRenamed(
        "node", "twin"
    )

    # Equivalent items inherit their representative's edges. If it has none, they may still be
    # similar to each other.
    is_similar = _meets_jaccard_threshold(
        F.col("shared"), F.col("size"), F.col("size"), threshold
    )
    component = F.coalesce("component", F.when(is_similar, F.col("twin")), "item")
    return lookup(items, labels, ["twin"]).select(
        "item", "size", component.alias("component")
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _find_equivalent_items(members: DataFrame) -> DataFrame:
    """Map each item to the minimum item with the same set size and 128-bit shared-token digest."""
    is_shared = F.col("items") > 1
    hash_sums = [
        sum_or_zero(F.when(is_shared, widen_integer(F.xxhash64(F.lit(salt), "token"))))
        for salt in range(2)
    ]
    items = members.groupBy("item").agg(
        F.count("*").alias("size"),
        F.count_if(is_shared).alias("shared"),
        F.concat_ws(",", *hash_sums).alias("digest"),
    )
    signature_cols = ["size", "shared", "digest"]
    representatives = items.groupBy(*signature_cols).agg(F.min("item").alias("twin"))
    return lookup(items, representatives, signature_cols).drop("digest")


def _get_prefix_tokens(
    shared_tokens: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each item's prefix: the tokens that could be the rarest shared with a similar item.

    ``rest`` counts the item's remaining tokens, including this one. ``anchor`` marks the shorter
    indexing prefix, which applies when the item is the smaller set of a pair.
    """
    ranked = Timeline.of(members, ["item"], ["items", "token"]).scan(
        shared_tokens, rank=row_number()
    )
    remaining = F.col("shared") - F.col("rank") + 1
    size = F.col("size")
    return ranked.filter(
        _meets_jaccard_threshold(remaining, size, remaining, threshold)
    ).select(
        "token",
        "item",
        "size",
        remaining.alias("rest"),
        _meets_jaccard_threshold(remaining, size, size, threshold).alias("anchor"),
        F.col("item").alias("component"),
    )


def _is_crowded(prefixes: DataFrame) -> bool:
    token_stats = prefixes.groupBy("token").agg(
        F.count("*").cast("double").alias("postings"),
        F.count_if("anchor").alias("anchors"),
    )
    excess_candidates = F.col("postings") * (F.col("anchors") - _CANDIDATES_PER_POSTING)
    return token_stats.agg(sum_or_zero(excess_candidates)).first()[0] > 0


def _item_struct(side: str) -> Column:
    return F.struct("size", "item", "rest", "component").alias(side)


def _build_hub_pairs(prefixes: DataFrame) -> DataFrame:
    order_cols = [F.xxhash64("token", "item"), "item"]
    hubs = top_n_per_key(
        prefixes.filter("anchor"), ["token"], order_cols, _HUBS_PER_TOKEN
    )
    return lookup(
        prefixes.select("token", _item_struct("b")),
        hubs.select("token", _item_struct("a")),
        ["token"],
        "inner",
    )


def _build_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each token's anchors with sets of equal or greater size in other components.

    Pairs within a token's largest component are never generated. The join key is salted with
    ``slice`` to spread a hot token across many tasks.
    """
    component_stats = prefixes.groupBy("token", "component").agg(
        F.count("*").alias("postings"), F.count_if("anchor").alias("anchors")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.max(F.struct("postings", "component"))["component"].alias("largest"),
        F.ceil(F.sum("anchors") / _ANCHORS_PER_SLICE).alias("slices"),
        F.count("*").alias("components"),
    )
    candidate_tokens = token_stats.filter(
        (F.col("components") > 1) & (F.col("slices") > 0)
    )
    postings = lookup(prefixes, candidate_tokens, ["token"], "inner")
    in_largest = F.col("component") == F.col("largest")
    anchors = postings.filter("anchor").select(
        "token",
        F.pmod(F.xxhash64("item"), "slices").alias("slice"),
        in_largest.alias("in_largest"),
        _item_struct("a"),
    )
    probe_flags = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
    probes = postings.select(
        "token", "slices", F.explode(probe_flags).alias("in_largest"), _item_struct("b")
    ).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    # Use a fixed partition count, since the cost scales with the number of pairs, not input bytes.
    join_keys = ["token", "slice", "in_largest"]
    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    pairs = probes.repartition(num_partitions, *join_keys).join(anchors, join_keys)
    return pairs.filter(
        (F.col("a") < F.col("b")) & (F.col("a.component") != F.col("b.component"))
    )


def _verify(pairs: DataFrame, members: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each candidate pair's token overlap and keep those meeting the Jaccard threshold."""
    sizes = F.col("a.size"), F.col("b.size")
    candidates = pairs.filter(
        _meets_jaccard_threshold(F.least("a.rest", "b.rest"), *sizes, threshold)
    ).select(
        F.col("a.item").alias("a"),
        F.col("b.item").alias("b"),
        F.col("a.size").alias("a_size"),
        F.col("b.size").alias("b_size"),
    )
    shared_tokens = members.filter(F.col("items") > 1)
    a_tokens = candidates.distinct().join(
        shared_tokens.select(F.col("item").alias("a"), "token"), "a"
    )
    b_tokens = shared_tokens.select(F.col("item").alias("b"), "token")
    overlaps = (
        lookup(a_tokens, b_tokens, ["b", "token"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
    )
    is_similar = _meets_jaccard_threshold(
        F.col("count"), F.col("a_size"), F.col("b_size"), threshold
    )
    return overlaps.filter(is_similar).select("a", "b")
