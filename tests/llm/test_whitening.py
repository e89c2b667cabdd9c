from math import inf, nan

import numpy as np
import pytest

from outreach.llm import jobs
from outreach.llm.lanczos import truncated_svd
from outreach.llm.whitening import Whitening, _downcast_block, fit_whitening, whiten
from tests.llm.support import embeddings
from tests.support import physical_plan

RNG = np.random.default_rng(0)


def make_matrix_with_singular_values(values, n_rows=200):
    left, _ = np.linalg.qr(RNG.normal(size=(max(n_rows, len(values)), len(values))))
    right, _ = np.linalg.qr(RNG.normal(size=(len(values), len(values))))
    return left * values @ right


def decompose(x, k):
    projections = []

    def gram_products(vector):
        projections.append(x @ vector)
        return x.T @ projections[-1], projections[-1] @ projections[-1]

    def squared_residual(components):
        return np.square(x - x @ components.T @ components).sum()

    result = truncated_svd(
        gram_products, squared_residual, x.shape[1], np.square(x).sum(), k, seed=1
    )
    return *result, len(projections)


MATRICES = {
    "noise": RNG.normal(size=(500, 64)),
    "fewer rows than columns": RNG.normal(size=(9, 64)),
    "constant columns": np.pad(RNG.normal(size=(100, 20)), ((0, 0), (20, 24))),
    "all values equal": np.vstack([np.eye(40), -np.eye(40)]),
    "repeated leaders": make_matrix_with_singular_values(
        [9, 9, 9, 7, 7, *0.9 ** np.arange(195)]
    ),
    "repeats in a flat spectrum": make_matrix_with_singular_values(
        [2, 2, 2, *np.linspace(1.9, 1, 61)]
    ),
    "steep spectrum": make_matrix_with_singular_values(0.5 ** np.arange(30)),
    "one column": RNG.normal(size=(5, 1)),
    "zeros": np.zeros((4, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_truncated_svd_matches_dense_svd(name):
    x = MATRICES[name]
    eigenvalues, components, _ = decompose(x, 16)
    expected = (
        np.linalg.svd(x, compute_uv=False)[: min(16, np.linalg.matrix_rank(x))] ** 2
    )
    tol = 1e-13 * np.square(x).sum()
    assert eigenvalues == pytest.approx(expected, rel=0, abs=tol)
    assert components @ components.T == pytest.approx(
        np.eye(len(components)), abs=1e-13
    )
    assert components @ x.T @ x == pytest.approx(
        eigenvalues[:, None] * components, rel=0, abs=tol
    )


@pytest.mark.parametrize("outlier", [0, 10_000])
def test_random_integer_matrices_of_any_rank_whiten_to_identity_covariance(outlier):
    for seed in range(150):
        rng = np.random.default_rng(seed)
        matrix = rng.integers(0, rng.integers(2, 20), rng.integers(1, [40, 70]))
        matrix *= rng.random(matrix.shape) < rng.choice([0.03, 0.3, 1])
        matrix[0, 0] += outlier
        x = np.unique(matrix, axis=0)
        x = x - x.mean(axis=0)
        eigenvalues, components, _ = decompose(x, 16)
        whitened = x @ components.T / np.sqrt(eigenvalues)
        rank = min(16, np.linalg.matrix_rank(x, tol=1e-8))
        assert eigenvalues == pytest.approx(
            np.linalg.svd(x)[1][:rank] ** 2, rel=1e-5
        ), seed
        assert whitened.T @ whitened == pytest.approx(np.eye(rank), abs=1e-5), seed


def test_decaying_spectrum_converges_in_far_fewer_passes_than_columns():
    assert (
        decompose(make_matrix_with_singular_values(1 / np.arange(1, 401) ** 0.5), 4)[-1]
        < 80
    )


@pytest.mark.parametrize(
    ("entries", "n_bytes"),
    [
        ([1e6, 1e6 + 127, 1e6 - 128], 1),
        ([1e6, 1e6 + 128], 2),
        ([1e6, 1e6 + 2**15], 4),
        (np.float32([0.1, -3e-9]), 4),
        ([0.1, 0.2], 8),
        ([0, 1e300], 8),
    ],
)
def test_downcast_block_uses_smallest_lossless_dtype(entries, n_bytes):
    block = np.array(entries, float)[:, None]
    downcast, offset = _downcast_block(block, block[0])
    assert downcast.itemsize == n_bytes and np.array_equal(
        downcast - offset, block - block[0]
    )


def test_fit_deduplicates_vectors_and_preserves_precision_with_large_offset(spark):
    points = RNG.integers(0, 9, (60, 3)) * [1, 2, 4] + 2**23
    rows = list(enumerate(points.tolist() + [points[0].tolist()] * 500))
    model = fit_whitening(embeddings(spark, rows))
    distinct = np.unique(points, axis=0) - 2**23
    variances = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert model.n_vectors == len(distinct) and model.identity_error < 1e-13
    assert model.variances == pytest.approx(variances, rel=1e-13)


def test_extreme_outlier_preserves_precision_of_other_components(spark):
    points = RNG.integers(0, 9, (80, 6))
    points[0] = RNG.integers(1, 9, 6) << 27
    model = fit_whitening(
        embeddings(spark, list(enumerate(points.astype(float).tolist())))
    )
    distinct = np.unique(points, axis=0)
    singular_values = np.linalg.svd(distinct - distinct.mean(axis=0), compute_uv=False)
    assert model.variances == pytest.approx(
        singular_values**2 / len(distinct), rel=1e-6
    )
    assert model.identity_error < 1e-6


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [(1, None), (2, []), (3, [1, None]), (4, [nan, 1]), (5, [1, -inf])]
    vectors_df = embeddings(
        spark, [*invalid_rows, (6, [0, 0]), (7, [4]), (7, [4]), (None, [4])]
    )
    model = fit_whitening(vectors_df)
    rows = sorted(
        (row.vec_id or 0, *row.whitened) for row in whiten(vectors_df, model).collect()
    )
    assert np.array(rows) == pytest.approx(np.array([(0, 1), (6, -1), (7, 1), (7, 1)]))
    assert model.explained == pytest.approx([1])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1]), (2, [0.5, 1])]])
def test_fewer_than_two_distinct_vectors_have_no_components(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("n_vectors", [0, 1, 30])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, n_vectors):
    rng = np.random.default_rng(1)
    path = str(tmp_path / "whitening.json")
    rows = list(enumerate(rng.normal(size=(40, 3)).tolist()))
    with pytest.raises(FileNotFoundError, match="whitening.json"):
        Whitening.load(spark, path)
    model = fit_whitening(embeddings(spark, rows[:n_vectors]))
    new_df = embeddings(spark, rows[30:])
    model.save(spark, path)
    actual_df = whiten(new_df, Whitening.load(spark, path))
    assert sorted(actual_df.collect()) == sorted(whiten(new_df, model).collect())


def test_deviations_are_exact_below_and_above_int64_limit(spark, tmp_path):
    points = [[n, n % 3] for n in range(20)] + [[2**23 + 1, 1]]
    embeddings(spark, list(enumerate(points))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = sorted(
        jobs.whitened_embeddings(spark, str(tmp_path)).filter("component = 1").collect()
    )
    x = 64 * np.array(points, object)
    deviations = np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    assert deviations[-2] < 2**63 < deviations[-1]
    expected = [
        *((deviation, None) for deviation in deviations[:-1]),
        (None, deviations[-1]),
    ]
    assert [(row.deviation, row.large_deviation) for row in rows] == expected


def test_job_matches_dense_eigendecomposition(spark, tmp_path):
    points = RNG.normal(0, 0.2, (150, 24)).astype(np.float32)
    points = np.vstack([points, points[:30], np.zeros((1, 24), np.float32)])
    invalid_rows = [(-1, None), (-2, [nan] * 24), (-3, [None] * 24), (-4, [inf] * 24)]
    rows = [*enumerate(points.tolist()), *invalid_rows]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    assert physical_plan(result_df).count(") ArrowEvalPython") == 1
    columns = result_df.toArrow().to_pydict()
    actual = {name: np.reshape(values, (-1, 16)) for name, values in columns.items()}

    x = np.floor(64 * points.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov((n * distinct - sums).T / n, bias=True)
    )
    expected = ((n * x - sums) / n @ eigenvectors / np.sqrt(variances))[:, :-17:-1]
    signs = np.sign((expected * actual["whitened"]).sum(axis=0))
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(variances[:-17:-1] / variances.sum())
    assert (actual["deviation"].T == np.square(n * x - sums).sum(axis=1)).all()
    assert (actual["n"] == n).all() and (actual["component"] == np.arange(1, 17)).all()
    assert actual["identity_error"].max() < 1e-12
