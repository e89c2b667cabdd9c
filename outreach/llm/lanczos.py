"""Truncated SVD of a tall matrix X by Golub-Kahan-Lanczos bidiagonalisation.

Step j computes `alpha u[j] = X v[j] - beta u[j - 1]` and `beta v[j + 1] = X' u[j] - alpha v[j]`,
and reorthogonalises both vectors against all earlier ones. The SVD of the small bidiagonal matrix
of alphas and betas then gives X's singular values and right singular vectors.

A left vector u has one entry per data row, so it is stored implicitly as the coefficients c with
u = X c. Its entries exist only inside the tasks of one pass, which computes X c and X' u together.
This requires linearly independent columns, so X is augmented with a multiple of the identity. That
leaves its singular vectors unchanged and shifts the squared singular values by a known amount.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# One pass over the data: given c, return X' u and the squared norm of u = X c.
ProductsFn = Callable[[np.ndarray], tuple[np.ndarray, float]]
# One pass: given orthonormal rows, return X's squared Frobenius norm after projecting them out.
ResidualFn = Callable[[np.ndarray], float]

# Residuals below this fraction of the largest singular value are treated as converged.
_CONVERGENCE_TOLERANCE = 1e-15
# Both are relative to the sum of squares being searched. Squared values closer than _EQUAL are
# treated as equal, and those below _RESOLVED have lost too much precision to be kept.
_EQUAL, _RESOLVED = 1e-13, 1e-5
# A residual below this fraction of the total sum of squares is treated as rounding error.
_ZERO_TOLERANCE = 1e-19


class Spectrum(NamedTuple):
    """Squared singular values in descending order, and their right singular vectors as rows."""

    squares: np.ndarray
    axes: np.ndarray


def truncated_svd(
    products_fn: ProductsFn,
    residual_fn: ResidualFn,
    n_features: int,
    total_ss: float,
    k: int,
    seed: int,
) -> Spectrum:
    """Return the top `k` nonzero singular pairs. `total_ss` is the sum of X's squared entries.

    Next to a dominant value, such as one caused by an outlier, small values are lost to rounding
    error. They are found in a later search on the deflated matrix, scaled by `residual_fn` alone.
    """
    rng = np.random.default_rng(seed)
    residual_ss = total_ss
    found = Spectrum(np.empty(0), np.empty((0, n_features)))
    while residual_ss > _ZERO_TOLERANCE * total_ss:
        new_pairs = _find_deflated_pairs(
            found.axes, products_fn, residual_ss, k - len(found.squares), rng
        )
        found = Spectrum(*map(np.concatenate, zip(found, new_pairs)))
        is_done = len(found.squares) == min(k, n_features) or not len(new_pairs.squares)
        residual_ss = 0.0 if is_done else residual_fn(found.axes)
    return found


def _find_deflated_pairs(
    locked_axes: np.ndarray,
    products_fn: ProductsFn,
    total_ss: float,
    k: int,
    rng: np.random.Generator,
) -> Spectrum:
    """Return up to `k` well-resolved singular pairs orthogonal to `locked_axes`.

    `total_ss` is the sum of squares left after projecting out those axes. A single Lanczos run finds
    a repeated value only once, so the search restarts in the orthogonal complement of the pairs
    found until that subspace cannot contain a value larger than the k-th.
    """
    found = Spectrum(np.empty(0), locked_axes[:0])
    upper_bound = total_ss
    subspace_dim = locked_axes.shape[1] - len(locked_axes)
    min_square = threshold = min(_RESOLVED, 0.5 / subspace_dim) * total_ss
    while len(found.squares) < subspace_dim and upper_bound > threshold:
        known = Spectrum(found.squares, np.vstack([locked_axes, found.axes]))
        n_wanted = max(k - len(found.squares), 1)
        new_pairs, next_bound = _bidiagonalise(
            products_fn, total_ss, known, n_wanted, rng
        )
        squares, axes = map(np.concatenate, zip(found, new_pairs))
        order = np.argsort(-squares, kind="stable")
        found = Spectrum(squares[order], axes[order])
        upper_bound = min(new_pairs.squares[0], next_bound)
        threshold = max(min_square, found.squares[k - 1 : k].sum() + _EQUAL * total_ss)
    top_indices = np.flatnonzero(found.squares > min_square)[:k]
    return Spectrum(found.squares[top_indices], found.axes[top_indices])


def _bidiagonalise(
    products_fn: ProductsFn,
    total_ss: float,
    known: Spectrum,
    n_wanted: int,
    rng: np.random.Generator,
) -> tuple[Spectrum, float]:
    """Return the leading converged pairs orthogonal to `known`, and a bound on any remaining value.

    The bound is the larger of the unexplained part of `total_ss` and the top unconverged square.
    """
    n_features = known.axes.shape[1]
    shift = total_ss / n_features
    subspace_dim = n_features - len(known.axes)
    # One row per step: the right vector v, the coefficients c of the left vector u, and X' u.
    right_basis, left_coeffs, products = np.empty((3, 0, n_features))
    alphas, betas = [], []
    residual = _orthogonalise(known.axes, rng.normal(size=n_features))
    while True:
        right = residual / np.linalg.norm(residual)
        left = right - betas[-1] * left_coeffs[-1] if betas else right
        product, squared_norm = products_fn(left)
        product = product + shift * left
        squared_norm = squared_norm + shift * left @ left
        projections = left_coeffs @ product
        alpha = np.sqrt(squared_norm - projections @ projections)
        left_coeffs = np.vstack(
            [left_coeffs, (left - projections @ left_coeffs) / alpha]
        )
        products = np.vstack([products, (product - projections @ products) / alpha])
        right_basis = np.vstack([right_basis, right])
        residual = _orthogonalise(
            np.vstack([known.axes, right_basis]), products[-1] - alpha * right
        )
        alphas.append(alpha)
        betas.append(
            np.linalg.norm(residual) if len(right_basis) < subspace_dim else 0.0
        )

        bidiag_u, ritz_values, bidiag_vt = np.linalg.svd(
            np.diag(alphas) + np.diag(betas[:-1], 1)
        )
        is_converged = (
            betas[-1] * np.abs(bidiag_u[-1]) <= _CONVERGENCE_TOLERANCE * ritz_values[0]
        )
        n_converged = int(np.cumprod(is_converged).sum())
        squares = ritz_values**2 - shift
        unexplained_ss = total_ss - known.squares.sum() - squares.sum()
        # Past half the subspace, ruling out missed repeated values is cheaper here than in a restart.
        if n_converged == len(ritz_values) or (
            n_converged >= n_wanted
            and (
                unexplained_ss <= squares[n_wanted - 1]
                or 2 * len(ritz_values) < subspace_dim
            )
        ):
            next_bound = squares[n_converged:].max(initial=unexplained_ss)
            return (
                Spectrum(squares[:n_converged], bidiag_vt[:n_converged] @ right_basis),
                next_bound,
            )


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Apply Gram-Schmidt against orthonormal rows. A second pass removes the rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector
