import random
import re
from collections import defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_by_doc_id,
    prose,
    reference_component_labels,
    words,
)
from tests.support import LARGE_DATA_CONF, collect_by_key, executed_plan, sql_settings
from wardrisk.llm import group_links, prefix_filter, ragged, sketches
from wardrisk.llm.components import connected_components
from wardrisk.llm.near_dedup import drop_near_duplicates, near_duplicates
from wardrisk.llm.prefix_filter import split_by_rare_features
from wardrisk.sources.tables import create_small_table


def brute_force_near_dedup(texts: list[str | None], percent: int) -> list[tuple]:
    tokenized = [
        words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for tokens in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    labels = reference_component_labels(len(texts), edges)
    return [
        (len(shingles), label, label == doc_id)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def collect_components(spark, texts, threshold: float = 0.8) -> list[tuple]:
    return collect_by_doc_id(
        near_duplicates(documents(spark, texts), threshold),
        "n_shingles",
        "component_id",
        "kept",
    )


def sketch_sets(*sets: np.ndarray) -> np.ndarray:
    return sketches.compute_signatures(
        sketches.RaggedSets(
            np.concatenate(sets),
            ragged.lengths_to_bounds([len(elements) for elements in sets]),
        ),
        seed=1,
    )


@pytest.fixture
def tiles(monkeypatch) -> list[list[int]]:
    """Record the number of members in each tile for every comparison step the test runs."""
    original_compare = group_links._compare
    tile_sizes = []

    def compare_spy(members, tile, similarity):
        tile_sizes.append([row[1] for row in members.groupBy(tile).count().collect()])
        return original_compare(members, tile, similarity)

    monkeypatch.setattr(group_links, "_compare", compare_spy)
    return tile_sizes


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_signatures_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    elements = np.random.default_rng(0).integers(
        2**63, size=(200, union), dtype=np.uint64
    )
    full_signatures = sketch_sets(*elements)
    subset_signatures = sketch_sets(*elements[:, : union * 4 // 5])
    match_counts = (full_signatures == subset_signatures).sum(axis=1)
    assert (full_signatures != sketches.EMPTY_BIN).all()
    assert match_counts.mean() / sketches.NUM_BINS == pytest.approx(0.8, abs=0.006)
    assert match_counts.var() <= 1.25 * sketches.NUM_BINS * 0.8 * 0.2
    assert (
        match_counts.min()
        >= sketches.min_signature_matches(0.8, 1e-5)
        > 0.6 * sketches.NUM_BINS
    )


def test_singleton_signature_has_no_empty_bins_and_is_independent_of_batch():
    singleton = np.array([7], np.uint64)
    large_set = np.arange(9000, dtype=np.uint64)
    assert (sketch_sets(singleton) != sketches.EMPTY_BIN).all()
    assert (
        sketch_sets(large_set, singleton[:0], singleton)[[0, 2]]
        == np.vstack([sketch_sets(large_set), sketch_sets(singleton)])
    ).all()


def test_near_duplicates_match_brute_force(spark):
    texts = [
        replace_random_words(prose(cluster, 150), seed, seed % 5)
        for cluster in range(12)
        for seed in range(cluster)
    ]
    chain_words = prose(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a a a a a",
        "a " * 99,
    ]
    texts += [prose(51, 120_000), replace_random_words(prose(51, 120_000), 0, 500)]
    random.Random(0).shuffle(texts)
    assert collect_components(spark, texts) == brute_force_near_dedup(texts, 80)


def test_similarity_threshold_is_inclusive(spark):
    texts = [prose(1, 104), prose(1, 89), prose(2, 104), prose(2, 88)]
    assert collect_components(spark, texts, 0.85) == [
        (100, 0, True),
        (85, 0, False),
        (100, 2, True),
        (84, 3, True),
    ]


@pytest.mark.parametrize("max_outer_blocks", [0, 1000])
def test_multi_block_groups_preserve_all_links(spark, monkeypatch, max_outer_blocks):
    monkeypatch.setattr(group_links, "MAX_OUTER_BLOCKS", max_outer_blocks)
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 16)
    variants = [
        replace_random_words(prose(0, 200), seed, 1 + seed % 6) for seed in range(180)
    ]
    texts = variants + [replace_random_words(text, 999, 1) for text in variants[5::12]]
    expected = brute_force_near_dedup(texts, 80)
    assert len({label for _, label, kept in expected if not kept}) > 5
    with sql_settings(spark, LARGE_DATA_CONF):
        assert collect_components(spark, texts) == expected


def test_large_duplicate_cluster_scales_linearly_with_bounded_tile_size(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 100)
    actual = collect_components(
        spark, [replace_random_words(prose(0, 300), seed, 1) for seed in range(2000)]
    )
    assert {label for _, label, _ in actual} == {0}
    (
        intra_block_signatures,
        cross_block_signatures,
        intra_block_texts,
        cross_block_texts,
    ) = map(sum, tiles)
    assert (
        cross_block_signatures < 0.1 * intra_block_signatures
        and intra_block_texts < 2500
        and cross_block_texts == 0
    )
    assert max(size for sizes in tiles for size in sizes) < 300


def test_pages_with_shared_boilerplate_scale_linearly_and_preserve_links(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 20)
    pages = [f"{prose(0, 160)} {prose(seed, 30 + seed % 20)}" for seed in range(1, 801)]
    texts = pages + [
        replace_random_words(page, seed, 1) for seed, page in enumerate(pages[::10])
    ]
    expected = brute_force_near_dedup(texts, 80)
    assert sum(kept for _, _, kept in expected) == len(pages)
    assert collect_components(spark, texts) == expected
    # Comparing all 44 blocks pairwise would shuffle each text 44 times.
    assert sum(map(sum, tiles[2:])) < 2 * len(texts)


def make_templated_pages(count: int) -> list[str]:
    """Generate pages from one template, filling each of its eight slots with one of ten phrases."""
    rng = random.Random(0)
    slots = [
        [
            f"{prose(slot, 18)} {prose(100 + 10 * slot + variant, 6)}"
            for variant in range(10)
        ]
        for slot in range(8)
    ]
    return [" ".join(map(rng.choice, slots)) for _ in range(count)]


def test_templated_pages_have_bounded_shuffle_volume_and_preserve_links(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(group_links, "BLOCK_MEMBERS", 24)
    pages = make_templated_pages(1400)
    texts = pages + [
        replace_random_words(page, seed, 1) for seed, page in enumerate(pages[::20])
    ]
    expected = brute_force_near_dedup(texts, 85)
    assert sum(kept for _, _, kept in expected) <= len(pages)
    assert collect_components(spark, texts, 0.85) == expected
    # Comparing all 62 blocks pairwise would shuffle each text 62 times.
    assert (
        sum(map(sum, tiles[2:])) < 6 * len(texts)
        and max(map(max, filter(None, tiles[2:]))) < 60
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_split_by_rare_features_keeps_similar_sets_together(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(prefix_filter, "SMALL_BLOCK_MEMBERS", 4)
    rng = random.Random(percent)
    sizes = [rng.randint(1, 20) for _ in range(300)]
    sets = [
        set(range(size)) ^ set(rng.sample(range(30), rng.randint(0, 3)))
        for size in sizes
        for _ in range(3)
    ]
    groups = [i // 3 for i in range(len(sets))] + [-1] * 600
    for _ in range(600):
        phrase_starts = [100 * slot + 10 * rng.randrange(9) for slot in range(1, 4)]
        sets.append(
            {
                *range(rng.randrange(4)),
                *(
                    start + offset
                    for start in phrase_starts
                    for offset in range(rng.randint(3, 4))
                ),
            }
        )
    rows = [
        (groups[doc_id], doc_id, " ".join(map(str, features)))
        for doc_id, features in enumerate(sets)
        if features
    ]
    members_df = create_small_table(
        spark, rows, "group long, doc_id long, text string"
    ).selectExpr("*", "binary(text) payload")
    to_unigram_sets = partial(sketches.shingle_sets, shingle_words=1)
    similarity = group_links.Similarity(
        to_unigram_sets,
        lambda intersection, union: 100 * intersection >= percent * union,
    )

    subgroups_by_doc = defaultdict(set)
    for row in split_by_rare_features(members_df, similarity).collect():
        subgroups_by_doc[row.doc_id].add(row.group)
    pairs = [
        (i, j) for i, j in combinations(range(len(sets)), 2) if groups[i] == groups[j]
    ]
    similar_pairs = [
        (i, j)
        for i, j in pairs
        if similarity.linked(len(sets[i] & sets[j]), len(sets[i] | sets[j]) or 1)
    ]
    assert len(similar_pairs) > 100 and all(
        subgroups_by_doc[i] & subgroups_by_doc[j] for i, j in similar_pairs
    )
    assert sum(
        bool(subgroups_by_doc[i] & subgroups_by_doc[j]) for i, j in pairs
    ) < 0.1 * len(pairs)


def test_drop_near_duplicates_shuffles_documents_once(spark):
    with sql_settings(spark, LARGE_DATA_CONF):
        plan = executed_plan(drop_near_duplicates(documents(spark, [prose(1, 20)] * 2)))
    # One exchange shuffles the documents and the other shuffles the keep/drop decisions.
    assert plan.count("Exchange") == 2 and plan.count("WindowGroupLimit") == 2


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((399, node) for node in range(100, 400)),
        (400, 400),
        (401, 402),
        (402, 401),
    ]
    expected = dict(enumerate(reference_component_labels(403, edges)))
    del expected[400]
    assert (
        collect_by_key(
            connected_components(create_small_table(spark, edges, "a long, b long")),
            "node",
            "component",
        )
        == expected
    )
