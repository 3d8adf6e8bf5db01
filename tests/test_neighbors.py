"""Test nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest

from tests.by_hand import make_cases_df, collect_as_numpy, brute_force_knn
from wardrisk.estimators import ColumnRoles
from wardrisk.models import NearestNeighbors, near_neighbors, neighbors, range_search
from wardrisk.models.base import TrainingSet
from wardrisk.operators import blocks
from wardrisk.operators.parcels import unpack_payloads
from wardrisk.sources.folders import Location
from wardrisk.sources.stored import StoredModel
from wardrisk.workspace import materialize


def scattered(rng, n):
    return rng.normal(size=(n, 8))


def on_a_grid(rng, n):
    return rng.integers(0, 9, (n, 2)).astype(float)


def one_third_copies(rng, n):
    return scattered(rng, n) * (rng.random((n, 1)) > 1 / 3)


def far_from_the_origin(rng, n):
    return 1e6 + rng.normal(size=(n, 3))


@pytest.mark.parametrize(
    "points", [scattered, on_a_grid, one_third_copies, far_from_the_origin]
)
@pytest.mark.parametrize(
    ("tile_rows", "tiles_per_part"),
    [(50, 16), (75, 1)],
    ids=["long parts", "three sweeps"],
)
def test_exact_search_with_split_tiles(
    spark, monkeypatch, points, tile_rows, tiles_per_part
):
    monkeypatch.setattr(blocks, "SMALL_BLOCK_ROWS", 75)
    monkeypatch.setattr(neighbors, "TILE_ROWS", tile_rows)
    monkeypatch.setattr(neighbors, "TILES_PER_PART", tiles_per_part)
    rng = np.random.default_rng(0)
    train_points = points(rng, 600)
    queries = points(rng, 200)

    model = NearestNeighbors().fit(make_cases_df(spark, train_points))
    actual = (
        model.nearest(make_cases_df(spark, queries)).orderBy("key", "rank").toArrow()
    )
    expected_ids, distances = brute_force_knn(train_points, queries, 5)
    assert actual["neighbor"].to_pylist() == expected_ids.ravel().tolist()
    assert actual["distance"].to_numpy() == pytest.approx(distances.ravel())


def test_sweep_returns_about_k_candidates_per_query_regardless_of_partition_count(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "TILE_ROWS", 100)
    monkeypatch.setattr(neighbors, "TILES_PER_PART", 1)
    original_sweep = neighbors.NeighborsModel._sweep
    sweep_stats = []

    def sweep_spy(model, queries, n_shards, partitions):
        candidates_df = materialize(
            original_sweep(model, queries, n_shards, partitions)
        )
        sweep_stats.append((len(partitions), candidates_df.count() / 300))
        return candidates_df

    monkeypatch.setattr(neighbors.NeighborsModel, "_sweep", sweep_spy)
    rng = np.random.default_rng(0)
    NearestNeighbors().fit(make_cases_df(spark, scattered(rng, 2400))).nearest(
        make_cases_df(spark, scattered(rng, 300))
    )
    # After n partitions have been searched, one more holds each of a query's top 5 with probability 1 / (n + 1).
    assert sweep_stats == [
        (3, 15),
        *((n, pytest.approx(5 * n / (n + 1), abs=0.5)) for n in (3, 6, 12)),
    ]


def test_index_keeps_cells_small_and_recall_high_at_max_regions(spark, monkeypatch):
    for name, limit in {
        "MAX_REGIONS": 4,
        "PART_ROWS": 600,
        "SHARE_ROWS": 300,
        "TRIAL_QUERIES": 200,
    }.items():
        monkeypatch.setattr(near_neighbors, name, limit)
    rng = np.random.default_rng(0)
    train_points = scattered(rng, 6000)
    queries = scattered(rng, 800)
    with TrainingSet(make_cases_df(spark, train_points), ColumnRoles()) as training_set:
        index = near_neighbors.CellIndex.build(training_set, cell_rows=20, seed=0)
        neighbors_df = near_neighbors.approximate_neighbors(
            training_set, make_cases_df(spark, queries), cell_rows=20
        )

    cell_sizes = unpack_payloads(index.parts.toArrow()["sizes"], np.int64)
    assert cell_sizes.sum() == 6000 and cell_sizes.max() < 80
    assert (
        index.reach_for(queries[:200], k=5, recall=0.9)[1]
        < len(cell_sizes) / index.parts.count() / 2
    )
    distances = (
        neighbors_df.orderBy("key", "rank")
        .toArrow()["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )
    assert (
        np.mean(
            distances <= brute_force_knn(train_points, queries, 5)[1][:, -1:] + 1e-9
        )
        > 0.85
    )


def test_predicts_majority_vote_of_five_neighbors(spark):
    model = NearestNeighbors().fit(
        make_cases_df(spark, np.arange(7.0)[:, None], np.array([0, 0, 1, 1, 1, 0, 0]))
    )
    scored_df = model.transform(make_cases_df(spark, np.array([[2.1]])))
    assert collect_as_numpy(
        scored_df, "probability", "prediction", "farthest_distance"
    )[0] == pytest.approx([0.6, 1, 2.1])


def with_flags(rng, n):
    return np.column_stack([scattered(rng, n), 5 * rng.integers(0, 2, (n, 3))])


def with_outliers(rng, n):
    return scattered(rng, n) * np.where(rng.random((n, 1)) < 0.01, 1e30, 1)


def closer_than_single_precision(rng, n):
    return on_a_grid(rng, n) + 1e-10 * rng.normal(size=(n, 2))


@pytest.mark.parametrize(
    "points",
    [
        on_a_grid,
        one_third_copies,
        far_from_the_origin,
        with_flags,
        with_outliers,
        closer_than_single_precision,
    ],
)
@pytest.mark.parametrize("scale", [1e-40, 1, 1e40])
def test_tightest_distance_bounds_retain_all_neighbors(points, scale):
    rng = np.random.default_rng(0)
    train_points = scale * points(rng, 3000)
    queries = scale * points(rng, 300)
    expected_ids, distances = brute_force_knn(train_points, queries, 5)
    actual = neighbors.nearest_pairs(
        queries, train_points, np.arange(3000), 5, distances[:, -1]
    )
    assert actual.member.tolist() == expected_ids.ravel().tolist()


def test_range_search_prunes_pairs_whose_binary_features_exceed_distance_bound():
    rng = np.random.default_rng(0)
    boxes = range_search.find_overlapping_boxes(
        with_flags(rng, 300), with_flags(rng, 6000), np.full(300, 3.0)
    )
    assert (
        sum(
            len(query_indices) * len(train_indices)
            for query_indices, train_indices in boxes
        )
        < 300 * 6000 / 7
    )


@pytest.mark.parametrize(
    ("points", "region_rows"),
    [(with_flags, 60), (on_a_grid, 40), (one_third_copies, 150)],
)
def test_saved_model_with_regions_finds_exact_neighbors_from_fewer_candidates(
    spark, monkeypatch, tmp_path, points, region_rows
):
    for name, limit in {
        "REGIONS_FROM_ROWS": 1,
        "SAMPLE_ROWS_PER_REGION": region_rows,
        "TILE_ROWS": 40,
    }.items():
        monkeypatch.setattr(neighbors, name, limit)
    original_sweep = neighbors.NeighborsModel._sweep
    candidate_dfs = []

    def sweep_spy(*args):
        candidate_dfs.append(materialize(original_sweep(*args)))
        return candidate_dfs[-1]

    monkeypatch.setattr(neighbors.NeighborsModel, "_sweep", sweep_spy)
    rng = np.random.default_rng(0)
    train_points = points(rng, 300)
    queries = points(rng, 120)
    stored_model = StoredModel(Location(spark, str(tmp_path)))
    stored_model.write(NearestNeighbors().fit(make_cases_df(spark, train_points)))

    actual = (
        stored_model.read()
        .nearest(make_cases_df(spark, queries))
        .orderBy("key", "rank")
        .toArrow()
    )
    assert (
        actual["neighbor"].to_pylist()
        == brute_force_knn(train_points, queries, 5)[0].ravel().tolist()
    )
    # Without a distance bound from its own region, a query would get five candidates from each of three partitions.
    assert candidate_dfs[0].count() < 12 * len(queries)


def test_query_searches_all_regions_when_its_region_has_fewer_than_k_points(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "REGIONS_FROM_ROWS", 1)
    monkeypatch.setattr(neighbors, "SAMPLE_ROWS_PER_REGION", 8)
    model = NearestNeighbors().fit(
        make_cases_df(spark, np.array([*range(8), 100.0, 101.0])[:, None])
    )
    actual = (
        model.nearest(make_cases_df(spark, np.array([[99.0], [0.0]])))
        .orderBy("key", "rank")
        .toArrow()
    )
    assert len(model.regions) == 2 and actual["neighbor"].to_pylist() == [
        8,
        9,
        7,
        6,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


def test_range_search_prunes_queries_that_differ_on_a_constant_binary_feature():
    rng = np.random.default_rng(0)
    queries = with_flags(rng, 300)
    train_points = with_flags(rng, 200)
    train_points[:, -1] = 0
    [(query_indices, _)] = range_search.find_overlapping_boxes(
        queries, train_points, np.full(300, 3.0)
    )
    assert query_indices.tolist() == np.flatnonzero(queries[:, -1] == 0).tolist()


def make_correlated_features(rng, n):
    x = with_flags(rng, n)
    return np.column_stack(
        [x, rng.integers(0, 4, n), x[:, :4] + 0.1 * rng.normal(size=(n, 4))]
    )


@pytest.mark.parametrize("offset", [0, 1e9])
def test_prefilter_without_binary_features_and_minor_axes_retains_all_neighbors(offset):
    rng = np.random.default_rng(0)
    train_points = offset + make_correlated_features(rng, 3000)
    queries = offset + make_correlated_features(rng, 300)
    expected_ids, distances = brute_force_knn(train_points, queries, 5)
    rotated = range_search.rotate_to_principal_axes(
        queries, train_points, distances[:, -1]
    )
    assert rotated.members[:, rotated.major].shape == (3000, 9) and rotated.members[
        :, rotated.flags
    ].shape == (3000, 3)

    assert (
        sum(
            pairs.shape[1]
            for pairs in range_search.find_pairs_within_bounds(
                queries, train_points, distances[:, -1]
            )
        )
        < 1520
    )
    actual = neighbors.nearest_pairs(
        queries, train_points, np.arange(3000), 5, distances[:, -1]
    )
    assert actual.member.tolist() == expected_ids.ravel().tolist()
