from collections import defaultdict

import numpy as np
import pytest

from outreach.llm import jobs, jobs_sql
from outreach.llm.kmeans_tree import KMeansTree
from outreach.llm.neighbours import IndexSettings, TreeIndex
from outreach.llm.range_join import RangeSettings, cosine_classes, assign_cells
from tests.llm.support import classes, embeddings, query_duckdb, read_table_rows
from tests.support import data_dir

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]
SMALL_INDEX_SETTINGS = IndexSettings(
    branching=4, leaf_rows=20, sample_rows=500, shard_rows=150, tile_queries=40
)


def make_clustered_vectors(count, dim, num_clusters, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=count)
    ]
    return (centres + spread * rng.normal(size=(count, dim))).astype(np.float32)


def find_exact_neighbours(points, query_id, k=10):
    distances = np.sqrt(np.square(points.astype(float) - points[query_id]).sum(axis=1))
    nearest_ids = [
        vec_id for vec_id in np.argsort(distances, kind="stable") if vec_id != query_id
    ][:k]
    return [(vec_id, distances[vec_id]) for vec_id in nearest_ids], distances


def group_by_query(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
    return neighbours_by_query


def compute_recall(neighbours_by_query, points):
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        expected, distances = find_exact_neighbours(points, query_id)
        assert neighbours == sorted(
            ((vec_id, distances[vec_id]) for vec_id, _ in neighbours),
            key=lambda x: x[::-1],
        )
        assert len(neighbours) == 10 and query_id not in dict(neighbours)
        hits += len(dict(expected).keys() & dict(neighbours).keys())
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize("width, threshold", [(3, 0.995), (24, 0.9)])
def test_range_join_matches_brute_force(spark, width, threshold):
    points = np.vstack(
        [
            make_clustered_vectors(400, width, 12, 0.35),
            make_clustered_vectors(200, width, 1, 0.01, seed=1),
        ]
    )
    points[:40] = points[0]
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    expected = classes(range(600), lambda a, b: similarities[a, b] >= threshold)
    expected |= {vec_id: (0, vec_id) for vec_id in range(600, 612)}
    vectors_df = embeddings(
        spark, enumerate([*points.tolist(), *INVALID_VECTORS, *INVALID_VECTORS])
    )
    rows = cosine_classes(
        vectors_df, RangeSettings(threshold, cell_rows=20, max_pivots=8)
    ).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected
    assert len(rows) == 612 and all(
        row.kept == (row.vec_id == row.component_id) for row in rows
    )


def test_only_vectors_near_cell_boundary_are_replicated(spark):
    vectors_df = embeddings(
        spark, enumerate(make_clustered_vectors(2000, 32, 20, 0.05).tolist())
    )
    points_df = vectors_df.selectExpr("vec_id AS id", "embedding")
    replicas_df = assign_cells(points_df, RangeSettings(0.98, cell_rows=50)).filter(
        "cell != home"
    )
    assert replicas_df.count() < 2 * 2000


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    counts_by_spread = {0.03: 2000, 0.25: 150, 0.4: 150}
    points = np.vstack(
        [
            make_clustered_vectors(count, 32, 1, spread)
            for spread, count in counts_by_spread.items()
        ]
    )
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    settings = RangeSettings(cell_rows=100)
    assigned_df = assign_cells(
        vectors_df.selectExpr("vec_id AS id", "embedding"), settings
    )
    cluster_cells = (
        assigned_df.filter("id < 2000").select("cell", "is_host").distinct().collect()
    )
    (host_cell,) = [cell for cell, is_host in cluster_cells if is_host]
    assert (host_cell, False) not in cluster_cells

    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    link_counts = dict(
        cosine_classes(vectors_df, settings).select("vec_id", "n_links").collect()
    )
    assert link_counts == dict(
        enumerate((unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1)
    )


@pytest.mark.parametrize("count", [0, 150])
def test_range_join_job_matches_reference_sql(spark, tmp_path, count):
    vectors = [
        *make_clustered_vectors(count, 2, 5, 0.2).tolist(),
        *INVALID_VECTORS[:count],
    ]
    vectors_df = embeddings(spark, enumerate(vectors))
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(map(tuple, jobs.similar_embeddings(spark, str(tmp_path)).collect()))
    arrow_table = vectors_df.select("vec_id", "embedding").toArrow()
    assert actual == query_duckdb(jobs_sql.SIMILAR_EMBEDDINGS, embeddings=arrow_table)


def test_range_join_handles_duplicates_extreme_magnitudes_mixed_dims_and_exact_threshold(
    spark,
):
    rows = [
        (1, [3, 1, 0]),
        (2, [3, 0, 1]),
        (3, [0, 1e30]),
        (3, [0, 1e30]),
        (4, [0, 1e-30, 0]),
        (None, [3, 1]),
    ]
    actual = sorted(
        map(tuple, cosine_classes(embeddings(spark, rows)).collect()), key=str
    )
    assert actual == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 2, 3, True),
        (3, 2, 3, True),
        (4, 2, 3, False),
        (None, 0, None, True),
    ]


def test_best_bin_first_starts_at_query_leaf_and_visits_each_leaf_once():
    points = make_clustered_vectors(500, 8, 10, 0.5).astype(float)
    tree = KMeansTree.fit(points, branching=3, leaf_points=10, seed=0)
    for point, leaf in zip(points[:20], tree.leaf_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaves)
        )


def test_calibrated_leaf_visits_meet_target_recall_on_held_out_queries(spark):
    points = make_clustered_vectors(3000, 16, 30, 0.6)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    index = TreeIndex.build(vectors_df, SMALL_INDEX_SETTINGS)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), calibration_queries=60
    ).cache()
    assert (
        index.leaf_sizes.sum() == 3000
        and result_df.first().leaf_visits < index.tree.leaves / 3
    )
    assert (
        len(group_by_query(result_df)) == 300
        and compute_recall(group_by_query(result_df), points) >= 0.9
    )


def test_full_recall_search_is_exact_with_many_duplicate_vectors(spark):
    points = make_clustered_vectors(900, 6, 5, 1.0).round()
    points[100:500] = points[0]
    vectors_df = embeddings(spark, enumerate([*points.tolist(), *INVALID_VECTORS]))
    result_df = TreeIndex.build(vectors_df, SMALL_INDEX_SETTINGS).search(
        vectors_df.filter("vec_id % 9 = 0"), recall=1.0
    )
    assert group_by_query(result_df) == {
        query_id: find_exact_neighbours(points, query_id)[0]
        for query_id in range(0, 900, 9)
    }


def test_search_handles_few_candidates_duplicate_rows_and_empty_inputs(spark):
    vectors_df = embeddings(
        spark, [(0, [1, 0]), (1, [4, 4]), (1, [4, 4]), (2, [3]), (None, [1, 0])]
    )
    index = TreeIndex.build(vectors_df)
    empty_df = embeddings(spark, [])
    assert group_by_query(index.search(vectors_df.filter("vec_id = 0"))) == {
        0: [(2, 2.0), (1, 5.0)]
    }
    assert (
        index.search(empty_df).count()
        == TreeIndex.build(empty_df).search(vectors_df).count()
        == 0
    )


def test_search_job_meets_target_recall(spark):
    points = np.array(
        [row["embedding"] for row in read_table_rows("embeddings", "sf0.1")], np.float32
    )
    actual = group_by_query(jobs.nearest_embeddings(spark, data_dir("sf0.1")))
    assert (
        list(actual) == list(range(0, len(points), 100))
        and compute_recall(actual, points) >= 0.9
    )
