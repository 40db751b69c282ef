"""NumPy kernels that run on executors, on batches that Spark has already aggregated."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONVERGENCE_TOLERANCE = 1e-11


def fit_smooth_l1_lines(
    times: pd.Series, values: pd.Series, weights: pd.Series, scale: float
) -> pd.DataFrame:
    """Fit one line per row of arrays, minimising the weighted sum of ``hypot(scale, residual)``.

    Each step blends the curvature of Newton's method, which converges fast, with that of iteratively
    reweighted least squares (IRLS), which always descends. ``damping`` is the IRLS share, adapted
    for each line.
    """
    n_lines = len(times)
    line_idx = np.repeat(np.arange(n_lines), times.map(len).to_numpy(dtype=np.int64))
    t, y, w = (
        np.concatenate([np.empty(0), *arrays]) for arrays in (times, values, weights)
    )

    def sum_by_line(terms: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, terms, minlength=n_lines)

    def solve_step(
        curvature: np.ndarray, neg_grad: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total_curvature = sum_by_line(curvature)
        t_mean = sum_by_line(curvature * t) / total_curvature
        offset = t - t_mean[line_idx]
        sxx = sum_by_line(curvature * offset**2)
        slope = np.divide(
            sum_by_line(neg_grad * offset), sxx, out=np.zeros(n_lines), where=sxx > 0
        )
        return slope, sum_by_line(neg_grad) / total_curvature - slope * t_mean

    a, b = solve_step(w, w * y)
    damping = np.ones(n_lines)
    while True:
        residual = y - a[line_idx] * t - b[line_idx]
        point_loss = np.hypot(scale, residual)
        loss, neg_grad = sum_by_line(w * point_loss), w * residual / point_loss
        blend = damping[line_idx] + (1 - damping[line_idx]) * (scale / point_loss) ** 2
        da, db = solve_step(w * blend / point_loss, neg_grad)
        dy = da[line_idx] * t + db[line_idx]
        improved = sum_by_line(w * np.hypot(scale, residual - dy)) < loss
        a = np.where(improved, a + da, a)
        b = np.where(improved, b + db, b)
        converged = (sum_by_line(neg_grad * dy) <= _CONVERGENCE_TOLERANCE * loss) | (
            ~improved & (damping == 1)
        )
        if converged.all():
            return pd.DataFrame({"a": a, "b": b})
        damping = np.where(improved, damping / 4, np.minimum(damping * 16, 1))


def compute_bootstrap_totals(shards: pd.DataFrame, replicates: int) -> pd.Series:
    """Return each shard's sum of resampled salaries for every bootstrap replicate.

    All shards of a group derive the same allocation of draws from the group's seed, so their
    combined sample, drawn with replacement, is exactly the size of the group.
    """
    totals = []
    for shard in shards.itertuples():
        group_size = shard.shard_sizes.sum()
        draws_per_shard = np.random.default_rng(shard.seed).multinomial(
            group_size, shard.shard_sizes / group_size, replicates
        )
        draws_per_salary = np.random.default_rng(
            [shard.seed, shard.position + 1]
        ).multinomial(
            draws_per_shard[:, shard.position], shard.copies / shard.copies.sum()
        )
        totals.append(draws_per_salary @ shard.salaries.astype(np.float64))
    return pd.Series(totals, dtype=object)
