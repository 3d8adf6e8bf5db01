"""Finding which members of a group are connected by similarity, however large the group.

A group is dealt into blocks of bounded size, and a task compares the members of one or two blocks. It reports one link
per member, to the smallest member that it reaches, and never the pairs.

Most groups are one block. In a larger one, every block also gets the same few anchor members. Members that reach the
same anchor are connected across blocks without being compared, so a crowd of near copies takes linear work. Only the
members outside that core are then compared with all blocks of their group, so that no link is lost. That too is linear
while they fill few blocks. A group with more of them is called loose, and is handed back to the caller.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardrisk.llm import ragged
from wardrisk.llm.frames import store
from wardrisk.llm.sketches import RaggedSets
from wardrisk.llm.texts import SUB_BATCH_BYTES, TextBatch

BLOCK_MEMBERS = 512
BLOCK_ELEMENTS = 500_000
# A crowd connects in smaller blocks too, which are cheaper and spread more evenly.
SMALL_BLOCK_MEMBERS = 64
# A block holds about this many members for each anchor.
MEMBERS_PER_ANCHOR = 20
MIN_ANCHORS = 4
# A group is loose if the members outside its core fill more blocks than this.
MAX_OUTER_BLOCKS = 4

MAX_MATRIX_CELLS = 1 << 22

COMPARISON_SCHEMA = (
    "group long, blocks long, doc_id long, root long, anchor long, payload binary"
)


@dataclass(frozen=True)
class Similarity:
    """How to read payloads as sets, and whether sets are linked, given the sizes of their intersection and union.

    ``linked`` is plain arithmetic, so that it serves arrays and columns alike.
    """

    as_sets: Callable[[TextBatch], RaggedSets]
    linked: Callable[[np.ndarray, np.ndarray], np.ndarray]


def spanning_links(
    members: DataFrame,
    similarity: Similarity,
    link_loose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Pairs of ids that connect the members of each group just as all their links would.

    ``members`` holds ``doc_id``, its binary ``payload``, its ``group``, and that group's ``n_members`` and
    ``n_elements``, the summed size of its sets. ``link_loose`` gets the members of the loose groups and returns their
    pairs. Without it, their blocks are compared two by two, in quadratic time, so the first blocks are then large too,
    to leave as few members as possible outside the core.
    """
    size = col("n_members")
    blocks = least(
        size, ceil(greatest(size / BLOCK_MEMBERS, col("n_elements") / BLOCK_ELEMENTS))
    )
    homes = greatest(blocks, ceil(size / SMALL_BLOCK_MEMBERS)) if link_loose else blocks
    is_anchor = _hash_bucket(size, "anchor") < greatest(
        lit(MIN_ANCHORS), size / homes / MEMBERS_PER_ANCHOR
    )
    dealt = members.withColumns(
        {
            "blocks": blocks,
            "homes": homes,
            "home": _hash_bucket(homes, "home"),
            "is_anchor": is_anchor,
        }
    )
    visits = dealt.withColumn(
        "block", expr("explode(if(is_anchor, sequence(0L, homes - 1), array(home)))")
    )
    visits = visits.withColumn("goes_on", expr("homes > 1 AND block = home"))
    in_blocks = store(_compare(visits, xxhash64("group", "block"), similarity))

    links = in_blocks.select("doc_id", "root")
    split = in_blocks.where("payload IS NOT NULL")
    layouts = store(_block_layouts(split))
    is_loose = col("outer_blocks") > MAX_OUTER_BLOCKS
    if link_loose and not layouts.where(is_loose).isEmpty():
        loose = split.select("group", "doc_id", "payload").join(
            layouts.where(is_loose), "group", "left_semi"
        )
        links = links.union(link_loose(loose))
        layouts = layouts.where(~is_loose)

    tiles = _remaining_tiles(split, layouts)
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    across = _compare(
        tiles.withColumns({"is_anchor": lit(False), "goes_on": lit(False)}),
        tile,
        similarity,
    )
    return links.union(across.select("doc_id", "root"))


def link_to_smallest(members: DataFrame) -> DataFrame:
    """Pair every member with the smallest of its group, without comparing them."""
    smallest = store(members.groupBy("group").agg(F.min("doc_id").alias("root")))
    return members.join(smallest, "group").select("doc_id", "root")


def _hash_bucket(choices: Column, purpose: str) -> Column:
    return pmod(xxhash64(lit(purpose), "group", "doc_id"), choices)


def _block_layouts(members: DataFrame) -> DataFrame:
    """For each split group with members outside its core: the core's anchor, and how many blocks either side fills.

    A few outer members are cheap to copy, so they meet the core in small blocks.
    """
    families = members.groupBy("group", "blocks", "anchor").count()
    largest = F.max(when(col("anchor").isNotNull(), struct("count", "anchor")))
    inside = coalesce(largest["count"], lit(0))
    everyone = F.sum("count")
    matching_size = greatest(everyone - inside, lit(SMALL_BLOCK_MEMBERS))
    sides = families.groupBy("group", "blocks").agg(
        largest["anchor"].alias("core"),
        ceil((everyone - inside) / everyone * col("blocks")).alias("outer_blocks"),
        ceil(greatest(inside / everyone * col("blocks"), inside / matching_size)).alias(
            "core_blocks"
        ),
    )
    return sides.where("outer_blocks > 0").drop("blocks")


def _remaining_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Deal split groups anew, those outside the core first, and pair each block with the blocks it has yet to meet."""
    in_core = expr("anchor = core")
    outer = col("outer_blocks")
    core = col("core_blocks")
    block = when(in_core, outer + _hash_bucket(core, "tile")).otherwise(
        _hash_bucket(outer, "tile")
    )
    partners = sequence(lit(0), when(in_core, outer).otherwise(outer + core) - 1)
    return (
        members.join(layouts, "group")
        .withColumn("block", block)
        .withColumn("partner", explode(partners))
    )


def _compare(members: DataFrame, tile: Column, similarity: Similarity) -> DataFrame:
    """For each member of each tile: the smallest member and anchor that it reaches, and its payload if it goes on."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_tiles(batches):
            payloads = TextBatch.of(rows["payload"])
            doc_ids = rows["doc_id"].to_numpy()
            tiles = np.append(
                np.flatnonzero(ragged.run_start_mask(rows["tile"].to_numpy())),
                len(rows),
            )
            roots = np.empty(len(rows), np.int64)
            for first, last in ragged.portions(payloads.bounds[tiles], SUB_BATCH_BYTES):
                elements, bounds = similarity.as_sets(
                    payloads.between(tiles[first], tiles[last])
                )
                for start, end in zip(tiles[first:last], tiles[first + 1 : last + 1]):
                    own = bounds[start - tiles[first] : end - tiles[first] + 1]
                    roots[start:end] = start + _component_roots(
                        RaggedSets(elements[own[0] : own[-1]], own), similarity
                    )

            anchors = np.flatnonzero(rows["is_anchor"])
            first_anchor = np.full(len(rows), len(rows))
            np.minimum.at(first_anchor, roots[anchors], anchors)
            reached = first_anchor[roots]
            found = {
                "root": doc_ids[roots],
                "anchor": pa.array(
                    doc_ids.take(reached, mode="clip"), mask=reached == len(rows)
                ),
                "payload": rows["payload"].take(
                    pc.if_else(rows["goes_on"], np.arange(len(rows)), None)
                ),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("group", "blocks", "doc_id")} | found
            )

    columns = members.select(
        tile.alias("tile"),
        "group",
        "blocks",
        "doc_id",
        "is_anchor",
        "goes_on",
        "payload",
    )
    return (
        columns.repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(compare, COMPARISON_SCHEMA)
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that end where a tile ends. Tiles are too many and too small for a call each."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        tiles = rows["tile"].to_numpy()
        last_start = int(np.searchsorted(tiles, tiles[-1]))
        held = rows.slice(last_start)
        if last_start:
            yield rows.slice(0, last_start)
    if held is not None:
        yield held


def _component_roots(sets: RaggedSets, similarity: Similarity) -> np.ndarray:
    """For each set, the first one that it is connected to."""
    sizes = np.diff(sets.bounds)
    shared = _intersection_sizes(sets)
    linked = similarity.linked(shared, sizes[:, None] + sizes - shared)
    roots = np.arange(len(sizes))
    unseen = linked.any(axis=1)
    while unseen.any():
        root = unseen.argmax()
        frontier = [root]
        while len(frontier):
            roots[frontier], unseen[frontier] = root, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unseen)
    return roots


def _intersection_sizes(sets: RaggedSets) -> np.ndarray:
    """The size of the intersection of any two different sets, as a matrix product over the elements they share."""
    count = len(sets.bounds) - 1
    by_element = np.argsort(sets.elements, kind="stable")
    heads = ragged.run_start_mask(sets.elements[by_element])
    is_shared = ~(heads & np.roll(heads, -1))
    rows = ragged.owners(sets.bounds)[by_element[is_shared]]
    columns = np.cumsum(heads[is_shared]) - 1
    total = np.count_nonzero(heads & is_shared)
    step = MAX_MATRIX_CELLS // count
    sizes = np.zeros((count, count), np.int64)
    for first in range(0, total, step):
        cells = slice(*np.searchsorted(columns, [first, first + step]))
        holds = np.zeros((count, min(step, total - first)), np.float32)
        holds[rows[cells], columns[cells] - first] = 1
        sizes += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(sizes, 0)
    return sizes
