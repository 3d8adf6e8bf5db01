"""Prefix filtering: split groups of sets by their rarest features without losing similar pairs (Xiao et al., 2008).

Pages from the same site share enough boilerplate to collide in the same buckets, although few are near-duplicates.
Their rare elements are what distinguishes them.

Elements with nearly identical posting lists, such as the shingles of one phrase, are merged into a feature (the
``trait`` column). Each set's features are sorted by ascending frequency, excluding those found in most of the group.
All elements before the first feature that two sets share are missing from their intersection. Similar sets therefore
either share a feature in their prefixes or can meet the threshold without sharing any. Each prefix feature defines a
subgroup of at most half the size, which is split recursively while it is large. Each set ends up grouped with the few
others that have the same values in several template fields.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    struct,
    xxhash64,
)

from wardrisk.llm.frames import without_broadcast, store
from wardrisk.llm.group_links import SMALL_BLOCK_MEMBERS, Similarity
from wardrisk.llm.texts import TextBatch, to_list_array, apply_text_udf
from wardrisk.workspace import ScratchScope, release

# Elements are merged into one feature if their posting lists have similar lengths and agree on this many MinHash values.
POSTING_SAMPLES = 3

# Columns describing a group member. ``lost`` counts the elements it cannot share with any candidate this group pairs it with.
_MEMBER_COLUMNS = ("group", "doc_id", "version", "size", "lost")


def split_by_rare_features(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Regroup ``members`` (``group``, ``doc_id``, ``payload``) as input for ``spanning_links``.

    ``similarity`` must be a Jaccard threshold over sets of 64-bit elements. Any two members of a group that meet the
    threshold share at least one output group, and members that cannot have a match are dropped. Posting lists are only
    aggregated with count and min, so frequent elements do not cause task skew.
    """
    with ScratchScope() as scratch:
        active_members, features = _extract_features(members, similarity)
        finalized_dfs = []
        while not active_members.isEmpty():
            previous_dfs = active_members, features
            finalized, active_members, features = _split_groups(
                active_members, features, similarity
            )
            finalized_dfs.append(finalized)
            release(*previous_dfs)
        assignments = reduce(DataFrame.union, finalized_dfs, active_members)
        group_sizes = store(
            assignments.groupBy("group").agg(
                count("*").alias("n_members"), F.sum("size").alias("n_elements")
            )
        )
        groups = collect_list(struct("group", "n_members", "n_elements")).alias(
            "groups"
        )
        regrouped = scratch.keep(
            store(
                assignments.join(group_sizes, "group")
                .groupBy("doc_id", "version")
                .agg(groups)
            )
        )
    versioned = members.select(
        "doc_id", xxhash64("payload").alias("version"), "payload"
    )
    joined = versioned.join(without_broadcast(regrouped), ["doc_id", "version"])
    return joined.select("doc_id", "payload", inline("groups"))


def _extract_features(
    members: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the members, and one row per member and feature (``trait``) with its element count (``weight``)."""

    def to_element_lists(payloads: TextBatch) -> pa.ListArray:
        elements, bounds = similarity.as_sets(payloads)
        return to_list_array(elements.view(np.int64), bounds)

    elements = apply_text_udf(
        members.sparkSession, to_element_lists, col("payload"), "array<long>"
    ).alias("elements")
    sets = members.select(
        "group", "doc_id", xxhash64("payload").alias("version"), elements
    )
    sized_sets = store(
        sets.selectExpr("*", "bigint(size(elements)) AS size", "0L AS lost")
    )
    postings = sized_sets.select(*_MEMBER_COLUMNS, explode("elements").alias("element"))
    min_hashes = (
        F.min(xxhash64(lit(seed), "doc_id")) for seed in range(POSTING_SAMPLES)
    )
    feature_id = xxhash64(floor(log2(count("*"))), *min_hashes).alias("trait")
    element_features = store(postings.groupBy("group", "element").agg(feature_id))
    features = store(
        postings.join(element_features, ["group", "element"])
        .groupBy(*_MEMBER_COLUMNS, "trait")
        .agg(count("*").alias("weight"))
    )
    active_members = store(sized_sets.select(*_MEMBER_COLUMNS))
    release(sized_sets, element_features)
    return active_members, features


def _split_groups(
    members: DataFrame, features: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run one split iteration, returning the finalized members and the members and features for the next iteration.

    A group is left unsplit if splitting would not reduce its candidate pairs, as with a large near-duplicate cluster.
    """

    def can_meet_threshold(n_lost: Column) -> Column:
        max_overlap = col("size") - n_lost
        return similarity.linked(
            max_overlap, greatest(max_overlap, "smallest") + n_lost
        )

    with ScratchScope() as scratch:
        group_stats = store(
            members.groupBy("group").agg(
                count("*").alias("n_members"), F.min("size").alias("smallest")
            )
        )
        feature_counts = (
            features.groupBy("group", "trait").count().join(group_stats, "group")
        )
        rare_features = store(
            feature_counts.where("2 * count <= n_members").select(
                "group", "trait", "count"
            )
        )
        frequency_window = Window.partitionBy(*_MEMBER_COLUMNS).orderBy(
            "count", "trait"
        )
        preceding_weight = F.sum("weight").over(frequency_window) - col("weight")
        ranked_features = store(
            features.join(rare_features, ["group", "trait"]).withColumn(
                "before", preceding_weight
            )
        )

        # Append a null sentinel feature to each list to cover pairs that share no rare feature.
        weights = ranked_features.select(*_MEMBER_COLUMNS, "weight").union(
            members.withColumn("weight", lit(0))
        )
        sentinels = weights.groupBy(*_MEMBER_COLUMNS).agg(
            F.sum("weight").alias("before")
        )
        candidates = (
            ranked_features.where("count > 1")
            .select(*_MEMBER_COLUMNS, "before", "trait")
            .union(sentinels.selectExpr("*", "NULL"))
        )
        prefixes = candidates.join(group_stats, "group").where(
            can_meet_threshold(col("lost") + col("before"))
        )
        assignments = store(
            prefixes.withColumn("part", xxhash64("group", "trait", lit("part")))
        )
        subgroups = store(
            assignments.groupBy("group", "part", "trait").count().where("count > 1")
        )
        pair_counts = (
            subgroups.groupBy("group")
            .agg(F.sum(F.pow("count", 2)).alias("pairs"))
            .join(group_stats, "group")
        )
        unsplit_groups = store(
            pair_counts.where("pairs >= pow(n_members, 2)").select("group")
        )

        needs_split = col("trait").isNotNull() & (col("count") > SMALL_BLOCK_MEMBERS)
        split_flags = subgroups.join(unsplit_groups, "group", "left_anti").select(
            "part", needs_split.alias("goes_on")
        )
        reassigned = store(
            assignments.join(split_flags, "part").select(
                *_MEMBER_COLUMNS, "part", col("before").alias("skipped"), "goes_on"
            )
        )
        subgroup_exprs = (
            "part AS group",
            "doc_id",
            "version",
            "size",
            "lost + skipped AS lost",
        )
        finalized = (
            reassigned.where("NOT goes_on")
            .selectExpr(*subgroup_exprs)
            .union(members.join(unsplit_groups, "group", "left_semi"))
        )
        remaining_features = (
            reassigned.where("goes_on")
            .join(ranked_features, list(_MEMBER_COLUMNS))
            .where("before > skipped")
        )
        results = (
            finalized,
            reassigned.where("goes_on").selectExpr(*subgroup_exprs),
            remaining_features.selectExpr(*subgroup_exprs, "trait", "weight"),
        )
        return tuple(scratch.keep(store(df)) for df in results)
