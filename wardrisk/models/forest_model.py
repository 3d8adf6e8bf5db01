"""Random forest scoring with subtrees stored in a DataFrame.

Trees are broadcast in size-limited batches as long as that is cheaper than shuffling the rows. When the trees are too
large for that, rows are routed through each top tree once and cogrouped with the subtrees they reach. Votes are summed
exactly, so both strategies produce identical scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from wardrisk.estimators import Saved
from wardrisk.functions.sql_text import quoted
from wardrisk.models.trees import Binning, Tree, TreeModel
from wardrisk.operators.blocks import Block, Blocks, Summary
from wardrisk.operators.parcels import (
    assign_salt_buckets,
    pack_groups,
    count_salt_buckets,
    unpack_payloads,
)
from wardrisk.sources.tables import create_small_table
from wardrisk.workspace import materialize, release

# Maximum bytes of trees per broadcast. One pass over the rows costs about as much as a shuffle for eight top trees.
BATCH_BYTES = 16 << 20
MIN_TOPS_PER_BATCH = 8

# Broadcast trees pass through the driver, so a forest that needs more batches than this stays on the executors.
MAX_BATCHES = 5

# Maximum rows that one task scores against a node's subtrees. Above this, the subtrees are replicated across tasks.
SCORING_ROWS = 262_144

VOTE_SCHEMA = "key bigint, vote double"


@dataclass(frozen=True)
class TopTree(Saved):
    """The upper levels shared by one or more ``trees``.

    For each of those trees, the leaves in ``branch_nodes`` continue as subtrees in the subtree table.
    """

    number: int
    trees: list[int]
    tree: Tree
    branch_nodes: np.ndarray


@dataclass(eq=False)
class ForestModel(TreeModel):
    """Random forest model that predicts the leaf's positive-class fraction, averaged over all trees."""

    key: str
    tops: list[TopTree]
    branches: DataFrame
    top_decrease: np.ndarray

    def _impurity_decrease(self) -> np.ndarray:
        decrease = self.top_decrease.copy()
        for feature, total in (
            self.branches.select(posexplode("decrease"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            decrease[feature] += total
        return decrease

    def _add_probability(self, df: DataFrame) -> DataFrame:
        trees = [(tree_id, top.tree) for top in self.tops for tree_id in top.trees]
        sizes_df = self.branches.groupBy("tree").agg(F.sum("n_bytes").alias("n_bytes"))
        max_top_bytes = max(len(top.tree.to_bytes()) for top in self.tops)
        batch_size = BATCH_BYTES // (
            max_top_bytes + (sizes_df.agg(F.max("n_bytes")).first()[0] or 0)
        )
        if batch_size * min(
            ceil(len(self.tops) / MIN_TOPS_PER_BATCH), MAX_BATCHES
        ) < len(trees):
            scored_df = self._send_rows(df)
        else:
            scored_df = self._send_trees(df, map(dict, batched(trees, batch_size)))
        return scored_df.select(
            *map(quoted, df.columns), (col("_votes") / len(trees)).alias("probability")
        )

    def _send_trees(
        self, df: DataFrame, batches: Iterable[Mapping[int, Tree]]
    ) -> DataFrame:
        base_df = scored_df = df.withColumn("_votes", lit(0.0))
        trees = None
        for tops in batches:
            if trees is not None:
                previous_df = base_df
                base_df = materialize(scored_df)
                release(previous_df)
                trees.destroy()
            trees = df.sparkSession.sparkContext.broadcast(self._whole_trees(tops))
            votes = self._score_batches(
                df, partial(_sum_tree_votes, trees=trees, binning=self.binning)
            )
            scored_df = base_df.withColumn("_votes", col("_votes") + votes)
        return scored_df

    def _whole_trees(self, tops: Mapping[int, Tree]) -> list[Tree]:
        subtrees = {tree_id: {} for tree_id in tops}
        for row in (
            self.branches.where(col("tree").isin(list(subtrees)))
            .select("tree", "node", "branch")
            .collect()
        ):
            subtrees[row.tree][row.node] = Tree.from_bytes(row.branch)
        return [top.with_branches(subtrees[tree_id]) for tree_id, top in tops.items()]

    def _send_rows(self, df: DataFrame) -> DataFrame:
        binning = self.binning
        with Blocks.of(df, self.key, self.features) as blocks:
            if blocks.n_rows == 0:
                return df.withColumn("_votes", lit(0.0))
            blocks.update(
                lambda block: {"bins": binning.apply(block["x"]), "key": block["key"]}
            )
            tops = df.sparkSession.sparkContext.broadcast(self.tops)
            votes_df = self._branch_votes(blocks, tops).union(
                blocks.to_frame(partial(_score_top_trees, tops=tops), VOTE_SCHEMA)
            )
            totals_df = materialize(
                votes_df.groupBy(col("key").alias(self.key)).agg(
                    F.sum("vote").alias("_votes")
                )
            )
        tops.destroy()
        return df.join(totals_df, self.key)

    def _branch_votes(self, blocks: Blocks, tops: Broadcast) -> DataFrame:
        """Return votes for rows that reach a subtree. Skewed nodes are salted, with a subtree copy per bucket."""
        width = len(self.features)
        group_keys = ("top", "node", "share")

        def count_rows_per_node(block: Block) -> Summary:
            bins = block["bins"]
            return {
                str(top.number): np.bincount(
                    top.tree.locate(bins), minlength=len(top.tree)
                )
                for top in tops.value
            }

        row_counts = blocks.total(
            count_rows_per_node, n_bytes=sum(8 * len(top.tree) for top in self.tops)
        )
        spark = blocks.df.sparkSession
        n_shares = spark.sparkContext.broadcast(
            [count_salt_buckets(counts, SCORING_ROWS) for counts in row_counts.values()]
        )
        bucket_rows = [
            (top.number, int(node), int(bucket_counts[node]))
            for top, bucket_counts in zip(self.tops, n_shares.value)
            for node in top.branch_nodes
        ]
        buckets_df = create_small_table(
            spark, bucket_rows, "top int, node int, shares int"
        ).where("shares > 0")
        subtrees_df = self.branches.join(buckets_df, ["top", "node"])
        subtrees_df = subtrees_df.selectExpr(
            "top", "node", "branch", "explode(sequence(0, shares - 1)) AS share"
        )
        routed_df = blocks.to_frame(
            partial(_route_rows_to_subtrees, tops=tops, n_shares=n_shares),
            "top int, node int, share int, keys binary, bins binary",
        )
        cogrouped = routed_df.groupBy(*group_keys).cogroup(
            subtrees_df.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            lambda payloads, subtrees: _score_subtrees(payloads, subtrees, width),
            VOTE_SCHEMA,
        )


def _sum_tree_votes(x: np.ndarray, trees: Broadcast, binning: Binning) -> np.ndarray:
    bins = binning.apply(x)
    return sum(_quantize_votes(tree.predict(bins)) for tree in trees.value)


def _route_rows_to_subtrees(
    block: Block, tops: Broadcast, n_shares: Broadcast
) -> Iterator[dict]:
    for top, bucket_counts in zip(tops.value, n_shares.value):
        nodes = top.tree.locate(block["bins"])
        in_subtree = np.isin(nodes, top.branch_nodes)
        keys = block["key"][in_subtree]
        group_keys = {
            "top": top.number,
            "node": nodes[in_subtree],
            "share": assign_salt_buckets(keys, bucket_counts[nodes[in_subtree]]),
        }
        yield pack_groups(group_keys, keys=keys, bins=block["bins"][in_subtree])


def _score_subtrees(payloads: pa.Table, subtrees: pa.Table, width: int) -> pa.Table:
    bins = unpack_payloads(payloads["bins"], np.uint8, width)
    votes = sum(
        _quantize_votes(Tree.from_bytes(subtree.as_py()).predict(bins))
        for subtree in subtrees["branch"]
    )
    return pa.table({"key": unpack_payloads(payloads["keys"], np.int64), "vote": votes})


def _score_top_trees(block: Block, tops: Broadcast) -> Iterator[dict]:
    """Yield each row's summed votes from the trees in which it ends at a top-tree leaf with no subtree."""
    votes = np.zeros(len(block["key"]))
    for top in tops.value:
        leaves = top.tree.locate(block["bins"])
        votes += (
            len(top.trees)
            * _quantize_votes(top.tree.value[leaves])
            * ~np.isin(leaves, top.branch_nodes)
        )
    yield {"key": block["key"], "vote": votes}


def _quantize_votes(probabilities: np.ndarray) -> np.ndarray:
    """Round probabilities to fixed-point precision so that their sum does not depend on summation order."""
    return np.rint(probabilities * 2.0**36) / 2.0**36
