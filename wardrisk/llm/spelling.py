"""Cluster spelling variants under their canonical form by searching a trie of letter counts.

The trie of a large vocabulary does not fit on one machine, so each subtrie is built and searched by one task. To limit
the fan-out of searches across subtries, the levels are ordered in three rotations. An edit changes at most two counts,
so in one rotation two neighbors (words at edit distance 1) match on the entire first third of the levels and diverge in
the second. Only that rotation emits the pair.

A node below the first third may still have too many words for one task. These oversized (``crowded``) nodes are stored
in a table, and Spark routes the searches through them with one join per level.
"""

import heapq
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from wardrisk.llm.count_trie import (
    EDIT_OFFSETS,
    NOTHING,
    SURPLUS,
    EncodedWords,
    find_near_pairs,
)
from wardrisk.llm.frames import store
from wardrisk.llm.texts import to_list_array
from wardrisk.workspace import ScratchScope, release, ship_package

LETTER = r"[A-Za-zÀ-ÿ]"

# The trie has one level per letter group. A search may first branch off its exact path in the middle third.
LETTER_GROUPS = 12
ROTATIONS = range(0, LETTER_GROUPS, LETTER_GROUPS // 3)
SURPLUS_LEVELS = range(ROTATIONS[1], ROTATIONS[2])

# Maximum words in one task's subtrie, and the task's limit on probes from other subtries as a multiple of that.
SUBTRIE_WORDS = 65_536
PROBES_PER_WORD = 2

# Subtries up to this size are not split for load balancing.
MIN_SUBTRIE_WORDS = 2_048

_NEIGHBOR_STATS_SCHEMA = "word string, n long, n_near long, form string, form_n long"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for every maximal run of Latin-1 letters.

    Null and empty texts yield no rows, word length is unbounded, and duplicate input rows yield duplicate words.
    """
    raw_word = explode(regexp_extract_all("text", lit(f"{LETTER}{{{min_length},}}"), 0))
    is_ascii = octet_length("run") == length("run")
    lowercased = when(is_ascii, lower("run")).otherwise(
        translate("run", ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", raw_word.alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def cluster_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    subtrie_words: int = SUBTRIE_WORDS,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences to its canonical form.

    Returns one row per word. ``n`` is its frequency and ``n_near`` the number of neighbors at Levenshtein distance 1,
    measured in code points. ``form`` is the most frequent neighbor, with ties broken by code-point order, provided that
    its frequency ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last word in
    the chain of ``form`` links.

    Null words and all other columns are ignored. Word length is unbounded. Empty input yields no rows.
    ``subtrie_words`` bounds per-task memory and does not affect the result.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError(
            "ratio must be above 1, so that forms cannot lead in a circle, and min_length at least 1"
        )
    ship_package(occurrences.sparkSession)
    with ScratchScope() as scratch:
        word_counts = (
            occurrences.where(length("word") >= min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        vocabulary = store(word_counts.where(col("n") >= min_count))
        letter_to_group, subtrie_words = _balance_letter_groups(vocabulary), min(
            subtrie_words, _words_per_partition(vocabulary)
        )
        routed = _route_to_subtries(
            store(vocabulary.withColumn("counts", _letter_counts(letter_to_group))),
            subtrie_words,
        )
        partial_stats = _search_subtries(
            routed.where("NOT crowded"), letter_to_group, subtrie_words
        ).unionByName(_join_oversized_leaves(routed.where("crowded")))
        candidate = when(
            expr(f"form_n div {ratio} >= n"),
            struct((-col("form_n")).alias("rarity"), "form"),
        )
        stats = partial_stats.groupBy("word", "n").agg(
            F.sum("n_near").alias("n_near"), F.min(candidate).alias("usual")
        )
        forms = store(
            stats.selectExpr(
                "word", "usual.form", "n", "n_near", "-usual.rarity AS form_n"
            )
        )
        release(vocabulary, routed)
        with_roots = forms.join(_resolve_root_forms(forms), "form", "left")
        root_expr = "coalesce(root, form, word) AS root"
        return scratch.keep(
            store(
                with_roots.selectExpr(
                    "word", "form", root_expr, "n", "n_near", "form_n"
                )
            )
        )


def _words_per_partition(vocabulary: DataFrame) -> int:
    """Return the word count per shuffle partition, over all rotations. A larger subtrie would be a straggler."""
    n_partitions = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(len(ROTATIONS) * vocabulary.count() // n_partitions, MIN_SUBTRIE_WORDS)


def _balance_letter_groups(vocabulary: DataFrame) -> np.ndarray:
    """Assign code points to groups of similar total frequency. The collect is bounded by the size of Unicode."""
    letters = (
        vocabulary.select(explode(split("word", "")).alias("letter"))
        .groupBy("letter")
        .count()
        .collect()
    )
    letter_to_group = np.zeros(
        1 + max((ord(letter) for letter, _ in letters), default=0), np.uint8
    )
    loads = [(0, group) for group in range(LETTER_GROUPS)]
    for letter, count in sorted(letters, key=lambda row: (-row["count"], row.letter)):
        load, group = loads[0]
        # The most frequent letters get separate groups, assigned round-robin to the three thirds of the levels.
        letter_to_group[ord(letter)] = ROTATIONS[group % 3] + group // 3
        heapq.heapreplace(loads, (load + count, group))
    return letter_to_group


def _letter_counts(letter_to_group: np.ndarray) -> Column:
    @arrow_udf("array<int>")
    def count_letters(words: pa.Array) -> pa.Array:
        counts = EncodedWords(
            words.to_pylist(), letter_to_group, LETTER_GROUPS
        ).counts.astype(np.int32)
        return to_list_array(counts.ravel(), np.arange(len(counts) + 1) * LETTER_GROUPS)

    return count_letters("word")


def _route_to_subtries(words: DataFrame, subtrie_words: int) -> DataFrame:
    """Route each word to the first node on each search path that is not ``crowded``, or else to an oversized leaf.

    ``node`` is a hash of the counts on the path, and ``spent`` is the edit state. A word is a member of the node where
    ``spent`` is ``NOTHING`` and a probe at the others.
    """

    def count_at(level: int) -> Column:
        return get("counts", (col("rotation") + level) % LETTER_GROUPS)

    rotated = words.withColumns(
        {"rotation": explode(lit(list(ROTATIONS))), "spent": lit(NOTHING)}
    )
    members = routed = rotated.withColumn(
        "node", xxhash64("rotation", *map(count_at, range(SURPLUS_LEVELS.start)))
    )
    for level in range(SURPLUS_LEVELS.start, LETTER_GROUPS + 1):
        node_sizes = members.groupBy("node").count()
        oversized = store(
            node_sizes.where(col("count") > subtrie_words).selectExpr(
                "node", "true AS crowded"
            )
        )
        routed = routed.join(oversized, "node", "left").fillna({"crowded": False})
        if level == LETTER_GROUPS or oversized.isEmpty():
            break
        members = members.join(oversized, "node", "left_semi").withColumn(
            "node", xxhash64("node", count_at(level))
        )

        can_branch = col("crowded") & col("spent").isin(
            SURPLUS, NOTHING if level in SURPLUS_LEVELS else SURPLUS
        )
        branches = explode(when(can_branch, lit([0, 1])).otherwise(lit([0])))
        edit_offset = when(col("spent") == NOTHING, EDIT_OFFSETS[NOTHING]).otherwise(
            EDIT_OFFSETS[SURPLUS]
        )
        count = count_at(level) + col("detour") * edit_offset
        child = when(col("crowded"), xxhash64("node", count)).otherwise(col("node"))
        expanded = routed.withColumn("detour", branches).where(count >= 0)
        routed = expanded.select(
            "word",
            "n",
            "counts",
            "rotation",
            child.alias("node"),
            expr("spent + detour AS spent"),
        )
    return store(routed.select("word", "n", "rotation", "node", "spent", "crowded"))


def _search_subtries(
    routed: DataFrame, letter_to_group: np.ndarray, subtrie_words: int
) -> DataFrame:
    """Compute partial neighbor stats. To handle skew, a subtrie is replicated across tasks and its probes salted."""
    n_salts = ceil(
        count_if(col("spent") != NOTHING) / (PROBES_PER_WORD * subtrie_words)
    )
    node_loads = routed.groupBy("node").agg(
        greatest(n_salts, lit(1)).alias("shares"), F.min("spent").alias("least")
    )
    non_empty_nodes = store(node_loads.where(col("least") == NOTHING).drop("least"))
    salted = routed.join(non_empty_nodes, "node").withColumn(
        "own_share", pmod(xxhash64("word"), "shares")
    )
    salt = expr(
        f"explode(if(spent = {NOTHING}, sequence(0, shares - 1), array(own_share)))"
    )
    role_exprs = (f"spent = {NOTHING} AS member", "share = own_share AS searches")
    rows = salted.withColumn("share", salt).selectExpr(
        "node", "share", "rotation", "word", "n", *role_exprs
    )
    return rows.groupBy("node", "share").applyInArrow(
        lambda table: _search_subtrie(table, letter_to_group), _NEIGHBOR_STATS_SCHEMA
    )


def _search_subtrie(rows: pa.Table, letter_to_group: np.ndarray) -> pa.Table:
    """Return each word's neighbor count and most frequent neighbor within this task. Pairs are never shuffled."""
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
    is_member = rows["member"].to_numpy()
    is_query = rows["searches"].to_numpy()
    rotation = rows["rotation"][0].as_py()
    letter_to_level = (letter_to_group + (LETTER_GROUPS - rotation)) % LETTER_GROUPS
    encoded = EncodedWords(rows["word"].to_pylist(), letter_to_level, LETTER_GROUPS)
    n_neighbors = np.zeros(len(rows), np.int64)
    best_neighbor = np.full(len(rows), len(rows))
    for probes, matches in find_near_pairs(
        encoded, np.flatnonzero(is_member), SURPLUS_LEVELS, within_leaves=rotation == 0
    ):
        pairs = np.array([probes, matches])[:, is_query[probes]]
        np.add.at(n_neighbors, pairs.ravel(), 1)
        np.minimum.at(best_neighbor, pairs.ravel(), pairs[::-1].ravel())
    forms = rows.take(pa.array(best_neighbor, mask=n_neighbors == 0))
    stats = {
        "word": rows["word"],
        "n": rows["n"],
        "n_near": n_neighbors,
        "form": forms["word"],
        "form_n": forms["n"],
    }
    return pa.table(stats).filter(
        (n_neighbors > 0) | (is_member & is_query & (rotation == 0))
    )


def _join_oversized_leaves(routed: DataFrame) -> DataFrame:
    """Compute neighbor stats for leaves with too many anagrams for a task, by joining on single-character deletions."""
    deletions = "transform(sequence(1, length(word)), at -> overlay(word, '', at, 1))"

    def explode_join_keys(
        df: DataFrame, indel_keys: str, can_substitute: str
    ) -> DataFrame:
        without_gap = (
            f"transform({indel_keys}, rest -> struct(-1 AS gap, rest AS rest))"
        )
        with_gap = f"transform(if({can_substitute}, {deletions}, array()), (rest, gap) -> struct(gap AS gap, rest AS rest))"
        return df.selectExpr(
            "node", "word", "n", "spent", f"inline(concat({without_gap}, {with_gap}))"
        )

    members = routed.where(col("spent") == NOTHING)
    member_keys = explode_join_keys(members, "array(word)", "true").selectExpr(
        "node", "gap", "rest", "word AS other", "n AS other_n"
    )
    probes = routed.where(f"spent != {NOTHING} OR rotation = 0")
    probe_keys = explode_join_keys(
        probes,
        f"if(spent = {SURPLUS}, array_distinct({deletions}), array())",
        f"spent != {SURPLUS}",
    )
    pairs = probe_keys.join(member_keys, ["node", "gap", "rest"]).where(
        f"spent != {NOTHING} OR word < other"
    )
    symmetric_expr = "stack(2, word, n, 1L, other, other_n, other, other_n, 1L, word, n) AS (word, n, n_near, form, form_n)"
    return pairs.selectExpr(symmetric_expr).union(
        members.selectExpr("word", "n", "0L", "string(NULL)", "bigint(NULL)")
    )


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of every ``form`` that itself has a form, by pointer jumping. Each join doubles the hops."""
    edges = forms.where("form IS NOT NULL")
    roots = store(
        edges.selectExpr("word AS form", "form AS root").join(
            edges.select("form").distinct(), "form"
        )
    )
    while True:
        jumps = store(
            roots.join(
                roots.selectExpr("form AS root", "root AS further"), "root", "left"
            )
        )
        if jumps.where("further IS NOT NULL").isEmpty():
            return roots
        roots = jumps.selectExpr("form", "coalesce(further, root) AS root")
