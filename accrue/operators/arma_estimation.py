"""ARMA order selection and estimation, the only forecasting step that needs linear algebra.

Candidates are fitted by the two-stage regression of Hannan and Rissanen (1982) and compared by
AICc. The series in an Arrow batch are stacked into matrices and fitted together.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from accrue.runtime import register_pickle_by_value

MAX_ORDER = 5
ALL_ORDERS = tuple(
    (p, total_order - p)
    for total_order in range(MAX_ORDER + 1)
    for p in range(total_order, -1, -1)
)
LONG_AR_ORDER = 10
# Fits with an absolute partial autocorrelation at or above this limit are rejected as
# non-stationary or non-invertible.
STABILITY_LIMIT = 0.99
PADDING_STEP = 32
MAX_MATRIX_CELLS = 16_384

_FIT_SCHEMA = "ar array<double>, ma array<double>, intercept double, sigma2 double, errors array<double>"


def fit_arma(
    values: Column,
    candidate_means: Column,
    should_fit: Column,
    orders: Sequence[tuple[int, int]],
) -> Column:
    """Fit the best ARMA model to ``values`` over all (p, q) ``orders`` and ``candidate_means``.

    The returned struct's ``errors`` field holds the last q one-step errors, latest first. A series
    falls back to white noise if ``should_fit`` is false or no candidate is stable.
    """

    @pandas_udf(_FIT_SCHEMA)
    def arma_fit(
        series: pd.Series, means: pd.Series, fit_flags: pd.Series
    ) -> pd.DataFrame:
        trials = pd.DataFrame({"series": series, "centre": means, "fitted": fit_flags})
        trials = trials.explode("centre").rename_axis("row").reset_index()
        # Padding depends only on a series' own length, so its fit is independent of the batch.
        widths = (trials.series.map(len) // PADDING_STEP + 1) * PADDING_STEP
        fits = []
        for width, group in trials.groupby(widths):
            batch_size = max(1, MAX_MATRIX_CELLS // width)
            for start in range(0, len(group), batch_size):
                fits.append(
                    _fit_batch(group.iloc[start : start + batch_size], width, orders)
                )
        ranked = (
            pd.concat(fits).sort_index().sort_values(["row", "aicc"], kind="stable")
        )
        return ranked.drop_duplicates("row").drop(columns=["row", "aicc"])

    return arma_fit(values, candidate_means, should_fit)


def _fit_batch(
    trials: pd.DataFrame, width: int, orders: Sequence[tuple[int, int]]
) -> pd.DataFrame:
    """Fit a batch of series, centred and left-padded with zeros to form one matrix."""
    lengths = trials.series.map(len).to_numpy()
    means = trials.centre.to_numpy(float)
    values = np.zeros((len(trials), width))
    values[np.arange(width) >= width - lengths[:, None]] = np.concatenate(
        trials.series.tolist()
    ) - np.repeat(means, lengths)

    candidates = [*orders, (0, 0)]
    ar, ma = _hannan_rissanen(values, lengths, candidates)
    total_orders = np.array([p + q for p, q in candidates])
    is_valid = _is_stable(ar) & _is_stable(-ma) & trials.fitted.to_numpy(bool)[:, None]
    errors = _one_step_errors(
        values, ar * is_valid[..., None], ma * is_valid[..., None]
    )

    n_obs = np.maximum(lengths, 1)[:, None]
    sigma2 = (errors**2).sum(axis=0) / n_obs
    n_params = total_orders + 1 + (means != 0)[:, None]
    penalty = 2 * n_params * n_obs / np.maximum(n_obs - n_params - 1, 0.5)
    aicc = np.where(
        is_valid, n_obs * np.log(np.maximum(sigma2, 1e-300)) + penalty, np.inf
    )
    aicc[:, -1] = np.finfo(float).max

    fits = []
    for i, best in enumerate(aicc.argmin(axis=1)):
        p, q = candidates[best]
        phi = ar[i, best, :p]
        theta = ma[i, best, :q]
        recent_errors = errors[::-1, i, best][:q].copy()
        intercept = means[i] * (1 - phi.sum())
        fits.append(
            (aicc[i, best], phi, theta, intercept, sigma2[i, best], recent_errors)
        )
    columns = ["aicc", "ar", "ma", "intercept", "sigma2", "errors"]
    return pd.DataFrame(fits, index=trials.index, columns=columns).assign(
        row=trials.row
    )


def _hannan_rissanen(
    values: np.ndarray, lengths: np.ndarray, candidates: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate AR and MA coefficients, indexed by series, candidate and lag.

    A long autoregression, with at least four observations per lag, estimates the unobserved shocks.
    Each candidate is then fitted by regressing on lagged values and lagged shocks.
    """
    lagged = _lag_matrix(values, LONG_AR_ORDER)
    long_ar_lags = (
        lagged * (np.arange(LONG_AR_ORDER) < lengths[:, None] // 4)[:, None, :]
    )
    shocks = (
        values
        - (long_ar_lags @ _solve_ridge(*_normal_equations(long_ar_lags, values)))[
            ..., 0
        ]
    )
    regressors = np.concatenate(
        [lagged[..., :MAX_ORDER], _lag_matrix(shocks, MAX_ORDER)], axis=2
    )
    gram, moments = _normal_equations(regressors, values)
    coefficients = np.zeros((len(values), len(candidates), 2 * MAX_ORDER))
    for i, (p, q) in enumerate(candidates):
        indices = np.r_[:p, MAX_ORDER : MAX_ORDER + q]
        coefficients[:, i, indices] = _solve_ridge(
            gram[:, indices[:, None], indices], moments[:, indices]
        )[..., 0]
    return coefficients[..., :MAX_ORDER], coefficients[..., MAX_ORDER:]


def _one_step_errors(values: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Return in-sample one-step forecast errors, indexed by day, series and candidate."""
    ar_residuals = values[..., None] - _lag_matrix(values, MAX_ORDER) @ ar.transpose(
        0, 2, 1
    )
    errors = np.pad(ar_residuals.transpose(1, 0, 2), ((MAX_ORDER, 0), (0, 0), (0, 0)))
    reversed_ma = np.ascontiguousarray(ma.transpose(2, 0, 1)[::-1])
    for day in range(MAX_ORDER, len(errors)):
        errors[day] -= (reversed_ma * errors[day - MAX_ORDER : day]).sum(axis=0)
    return errors


def _is_stable(coefficients: np.ndarray) -> np.ndarray:
    """Check whether all roots of 1 - c1*z - c2*z^2 - ... lie outside the unit circle."""
    stable = np.ones(coefficients.shape[:-1], dtype=bool)
    while coefficients.shape[-1]:
        stable &= np.abs(coefficients[..., -1]) < STABILITY_LIMIT
        pacf = (coefficients[..., -1] * stable)[..., None]
        remaining = coefficients[..., :-1]
        coefficients = (remaining + pacf * remaining[..., ::-1]) / (1 - pacf**2)
    return stable


def _lag_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    padded = np.pad(values[:, :-1], ((0, 0), (lags, 0)))
    return np.lib.stride_tricks.sliding_window_view(padded, lags, axis=1)[
        ..., ::-1
    ].copy()


def _normal_equations(
    regressors: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    transposed = regressors.transpose(0, 2, 1)
    return transposed @ regressors, transposed @ values[..., None]


def _solve_ridge(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    # A small ridge penalty keeps the system solvable with collinear or all-zero regressors.
    ridge = 1e-9 * np.trace(gram, axis1=1, axis2=2) + 1e-300
    return np.linalg.solve(gram + ridge[:, None, None] * np.eye(gram.shape[1]), moments)


register_pickle_by_value(__name__)
