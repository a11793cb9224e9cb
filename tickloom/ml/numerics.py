"""The array arithmetic that runs inside tasks: kernel margins, and an SVM fit on weighted points.

A support-vector matrix has one row per vector: its weight, then its three coordinates.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import batched, groupby, product

import numpy as np
from numpy.polynomial import chebyshev, legendre
from pyspark import cloudpickle

# Send these functions along with each task, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Problems are solved together up to this many points in all. Beyond it there is no overhead left to save.
_MAX_STACKED_POINTS = 2**14

# Where a kernel is sampled for its Legendre series, and the polynomials' values there.
_CHEBYSHEV_NODES = chebyshev.chebpts1(32)
_LEGENDRE_BASIS = legendre.legvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1)


def compute_margins(
    points: np.ndarray, gamma: float, intercept: float, vectors: np.ndarray
) -> np.ndarray:
    """The sigmoid-kernel decision value of each point.

    No matrix product is used, so a point's margin does not depend on its place in the batch.
    """
    mean, variance, trend = np.ascontiguousarray(points.T)
    total = np.zeros(len(points))
    for weight, z_mean, z_variance, z_trend in vectors:
        total += weight * np.tanh(
            gamma * (mean * z_mean + variance * z_variance + trend * z_trend)
        )
    return total + intercept


def compute_grid_margins(
    points: np.ndarray, gammas: Sequence[float], support: np.ndarray, models: np.ndarray
) -> np.ndarray:
    """The `margins` of all the models from `fit_kernel_grid`, by gamma, cost and point."""
    mean, variance, trend = np.ascontiguousarray(points.T)
    *weights, intercepts = np.moveaxis(models, -1, 0)[..., None]
    widths = np.reshape(gammas, (-1, 1, 1))
    total = np.zeros((*models.shape[:2], len(points)))
    for weight, (z_mean, z_variance, z_trend) in zip(weights, support):
        total += weight * np.tanh(
            widths * (mean * z_mean + variance * z_variance + trend * z_trend)
        )
    return total + intercepts


def fit_kernel_svm(
    points: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
    gamma: float,
    landmarks: int,
) -> tuple[float, np.ndarray]:
    """Fit a sigmoid-kernel SVM whose support vectors are a few well-spread points.

    This is the Nystroem method (Williams and Seeger, 2001). Returns the intercept and the vectors.
    """
    support, [[model]] = fit_kernel_grid(
        points, labels, costs, [gamma], [1.0], landmarks
    )
    return float(model[-1]), np.column_stack([model[:-1], support])


def fit_kernel_grid(
    points: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    gammas: Sequence[float],
    costs: Sequence[float],
    landmarks: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model of `fit_kernel_svm` for every gamma and cost, to points that each stand for `counts` examples.

    Returns the coordinates of the support vectors, which all models share, and the models by gamma and
    cost. Each is a weight per support vector followed by the intercept.
    """
    support = _sample_farthest_points(points, int(counts.argmax()), landmarks)
    lengths = np.linalg.norm(support, axis=1, keepdims=True)
    support = support / np.where(lengths > 0, lengths, 1)
    bases, mapped = [], []
    for gamma in gammas:
        strengths, directions = np.linalg.eigh(
            _positive_definite_kernel(support @ support.T, gamma)
        )
        usable = strengths > 1e-9 * max(strengths.max(), gamma)
        bases.append(directions[:, usable] / np.sqrt(strengths[usable]))
        mapped.append(np.tanh(gamma * points @ support.T) @ bases[-1])

    models = np.empty((len(gammas), len(costs), len(support) + 1))
    grid = product(range(len(gammas)), range(len(costs)))
    for _, same_shape in groupby(grid, lambda place: bases[place[0]].shape):
        for places in batched(same_shape, max(1, _MAX_STACKED_POINTS // len(points))):
            problems = np.array([mapped[row] for row, _ in places])
            solutions = _fit_linear_svms(
                problems,
                labels,
                np.array([counts * costs[column] for _, column in places]),
            )
            for (row, column), solution in zip(places, solutions):
                models[row, column] = np.append(
                    bases[row] @ solution[:-1], solution[-1]
                )
    return support, models


def fit_linear_svm(
    points: np.ndarray, labels: np.ndarray, costs: np.ndarray, tolerance: float = 1e-7
) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + sum(cost * hinge loss), and return w and the unpenalised intercept.

    A predictor-corrector interior-point method (Mehrotra, 1992). Each step solves one system as
    small as the number of features, and the number of steps hardly depends on the costs.
    """
    [solution] = _fit_linear_svms(points[None], labels, costs[None], tolerance)
    return solution[:-1], float(solution[-1])


def _fit_linear_svms(
    points: np.ndarray, labels: np.ndarray, costs: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Solve a stack of problems with the same labels in step. Returns a row of w and the intercept for each.

    On small problems the calls into NumPy cost more than the arithmetic, and a stack shares them. A problem
    leaves the stack when it has converged, so it takes the very steps that it would take alone.
    """
    problems, count, features = points.shape
    signs = np.where(labels == 1, 1.0, -1.0)
    solutions = np.zeros((problems, features + 1))
    if signs.min() == signs.max():
        solutions[:, -1] = signs[0]
        return solutions

    signed = (
        np.concatenate([points, np.ones((problems, count, 1))], axis=2) * signs[:, None]
    )
    totals = costs.sum(axis=1, keepdims=True)
    share = costs / totals
    ridge = np.append(np.ones(features), 0.0) / totals
    # Row 0 is each point's clearance of the margin and row 1 its loss, each with a multiplier.
    slacks = np.array([np.ones(costs.shape), np.full(costs.shape, 2.0)])
    multipliers = np.full(slacks.shape, 0.5)

    def newton_step(
        targets: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        pull = targets / multipliers - slacks
        net_pull = pull[0] - pull[1]
        force = (
            signed.swapaxes(1, 2)
            @ (share * (multipliers[0] + stiffness * net_pull))[..., None]
        )
        d_solution = np.linalg.solve(system, force - (ridge * solution)[..., None])
        shift = stiffness * (net_pull - (signed @ d_solution)[..., 0])
        d_multipliers = np.array([shift, -shift])
        d_slacks = pull - slacks * d_multipliers / multipliers
        steepest = -np.minimum(d_slacks / slacks, d_multipliers / multipliers).min(
            axis=(0, 2)
        )
        return (
            0.995 / np.maximum(steepest, 0.995)[:, None],
            d_solution[..., 0],
            d_slacks,
            d_multipliers,
        )

    unsolved, imbalance, diagonal = (
        np.arange(problems),
        np.ones((problems, 1)),
        np.arange(features + 1),
    )
    for _ in range(200):
        solution = solutions[unsolved]
        gap = _rowwise_dot((slacks * multipliers).sum(axis=0), share)
        objective = _rowwise_dot(ridge, solution**2) / 2 + _rowwise_dot(
            share, slacks[1]
        )
        going = ~((imbalance < tolerance) & (gap < tolerance * objective))[:, 0]
        if not going.any():
            break
        if not going.all():
            unsolved, signed, share, ridge, solution, gap, imbalance = (
                each[going]
                for each in (unsolved, signed, share, ridge, solution, gap, imbalance)
            )
            slacks, multipliers = slacks.compress(going, axis=1), multipliers.compress(
                going, axis=1
            )

        stiffness = 1 / (slacks / multipliers).sum(axis=0)
        system = signed.swapaxes(1, 2) @ (signed * (share * stiffness)[..., None])
        system[:, diagonal, diagonal] += ridge + 1e-13 * system[:, diagonal, diagonal]
        size, _, d_slacks, d_multipliers = newton_step(0.0)
        reachable = (
            (slacks + size * d_slacks) * (multipliers + size * d_multipliers)
        ).sum(axis=0)
        centre = np.float_power(_rowwise_dot(reachable, share) / gap, 3) * gap / 2
        size, d_solution, d_slacks, d_multipliers = newton_step(
            centre - size * d_slacks * d_multipliers
        )
        solutions[unsolved] = solution + size * d_solution
        slacks += size * d_slacks
        multipliers += size * d_multipliers
        imbalance *= 1 - size
    return solutions


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of each pair of rows, as a column."""
    return (left[:, None, :] @ right[:, :, None])[:, 0]


def _positive_definite_kernel(cosines: np.ndarray, gamma: float) -> np.ndarray:
    """The positive definite counterpart of the sigmoid kernel, by which a model's size is measured.

    The sigmoid kernel itself is indefinite, so some large models would go unpenalised. On a sphere, a
    kernel is definite exactly when no coefficient of its Legendre series is negative (Schoenberg, 1942).
    """
    series = np.linalg.solve(_LEGENDRE_BASIS, np.tanh(gamma * _CHEBYSHEV_NODES))
    return legendre.legval(cosines, np.abs(series))


def _sample_farthest_points(points: np.ndarray, first: int, count: int) -> np.ndarray:
    """Up to `count` distinct points, each the farthest from those taken before it."""
    taken = [first]
    distance = np.full(len(points), np.inf)
    while len(taken) < count:
        distance = np.minimum(distance, ((points - points[taken[-1]]) ** 2).sum(axis=1))
        if not distance.any():
            break
        taken.append(int(distance.argmax()))
    return points[taken]
