"""TBATS: a trigonometric seasonal state-space model with automatic component selection.

Based on De Livera, Hyndman and Snyder (2011). AIC selects the number of harmonics, the trend type
(none, damped or linear), and the autoregressive order of the errors. The Box-Cox transform is
omitted because balances can be zero or negative.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spokeflow.models.filters import LinearRecurrence, propagate_state
from spokeflow.models.per_station import map_stations
from spokeflow.models.regression import harmonics, lag_matrix, least_squares

COMPONENTS = ("harmonics", "trend", "ar_order", "alpha", "beta", "gamma", "aic")
_SCHEMA = (
    "forecast array<double>, harmonics int, trend string, ar_order int, "
    "alpha double, beta double, gamma double, aic double"
)

_DAMPING = {"none": 0.0, "damped": 0.95, "linear": 1.0}
_TREND_PARAMETERS = {"none": 0, "damped": 3, "linear": 2}
_ALPHA_GRID = (0.0, 0.0005, 0.003, 0.015, 0.06, 0.2, 0.6)
_GAMMA_GRID = (0.0, 0.0003, 0.001, 0.004, 0.015)
_BETA_RATIOS = (0.0, 0.02)
_MAX_AR_ORDER = 5
# A term that lowers AIC by this much is significant at about the 0.1% level.
_SIGNIFICANT_AIC_GAIN = 10


class _ModelSpec(NamedTuple):
    period: int
    harmonics: int
    trend: str = "none"
    alpha: float = 0.0
    beta: float = 0.0
    gamma: float = 0.0
    ar: tuple[float, ...] = ()

    def recursion(self) -> LinearRecurrence:
        """Build the recurrence. The state holds level, trend, a pair per harmonic, then the latest AR errors."""
        n_smoothed = 2 + 2 * self.harmonics
        damping = _DAMPING[self.trend]
        transition = np.eye(n_smoothed + len(self.ar), k=-1)
        transition[: n_smoothed + 1] = 0
        transition[:2, :2] = [[1, damping], [0, damping]]
        for i in range(2, n_smoothed, 2):
            angle = np.pi * i / self.period
            transition[i : i + 2, i : i + 2] = [
                [np.cos(angle), np.sin(angle)],
                [-np.sin(angle), np.cos(angle)],
            ]
        gain = np.array(
            [
                self.alpha,
                self.beta,
                *[self.gamma, 0.0] * self.harmonics,
                *np.eye(1, len(self.ar))[0],
            ]
        )
        transition[:, n_smoothed:] += np.outer(gain, self.ar)
        return LinearRecurrence(
            transition,
            gain,
            np.array([1.0, damping, *[1.0, 0.0] * self.harmonics, *self.ar]),
        )

    @property
    def n_parameters(self) -> int:
        return 3 + 2 * self.harmonics + _TREND_PARAMETERS[self.trend] + len(self.ar)


def _aic(rss: float, n_obs: int, n_parameters: int) -> float:
    if not np.isfinite(rss):
        return np.inf
    return n_obs * np.log(max(rss / n_obs, 1e-20)) + 2 * n_parameters


def _fit_nested_models(
    target: np.ndarray, terms: np.ndarray, sizes: range
) -> np.ndarray:
    """Fit least squares on the leading ``terms`` for each of ``sizes`` and return the selected model's coefficients.

    Terms are included up to the last clearly significant one, then for as long as AIC decreases.
    """
    gram = terms @ terms.T
    moments = terms @ target
    sum_of_squares = target @ target
    fits = [least_squares(gram[:size, :size], moments[:size]) for size in sizes]
    aic_gains = -np.diff(
        [
            _aic(sum_of_squares - fit @ moments[: len(fit)], len(target), len(fit))
            for fit in fits
        ]
    )
    best_index = np.flatnonzero(aic_gains > _SIGNIFICANT_AIC_GAIN).max(initial=-1) + 1
    while best_index < len(aic_gains) and aic_gains[best_index] > 0:
        best_index += 1
    return fits[best_index]


def _fit_initial_curves(
    values: np.ndarray, period: int, horizon: int
) -> tuple[int, dict[str, np.ndarray]]:
    """Return the number of harmonics and, per trend type, the deterministic curve implied by the initial states."""
    n_obs = len(values)
    hours = np.arange(len(values) + horizon)
    terms = np.vstack(
        [np.ones(len(hours)), harmonics(hours, period, (period - 1) // 2)]
    )
    weights = _fit_nested_models(values, terms[:, :n_obs], range(3, len(terms) + 1, 2))
    baseline = weights @ terms[: len(weights)]
    centered_hours = hours - (n_obs - 1) / 2
    slope = (
        centered_hours[:n_obs]
        @ (values - baseline[:n_obs])
        / (centered_hours[:n_obs] @ centered_hours[:n_obs])
    )
    return len(weights) // 2, {
        "none": baseline,
        "damped": baseline,
        "linear": baseline + slope * centered_hours,
    }


def select_and_forecast(values: np.ndarray, period: int, horizon: int) -> dict:
    """Select a model for one series and return its ``forecast`` and ``COMPONENTS``."""
    n_obs = len(values)
    n_harmonics, curves = _fit_initial_curves(values, period, horizon)

    def compute_residuals(spec: _ModelSpec) -> np.ndarray:
        # The recurrence is linear, so it can start from a zero state and track deviations from the initial curve.
        return spec.recursion().errors(values - curves[spec.trend][:n_obs])

    def compute_aic(spec: _ModelSpec) -> float:
        with np.errstate(over="ignore", invalid="ignore"):
            return _aic(np.sum(compute_residuals(spec) ** 2), n_obs, spec.n_parameters)

    def tune(spec: _ModelSpec) -> _ModelSpec:
        spec = min(
            (spec._replace(alpha=alpha) for alpha in _ALPHA_GRID), key=compute_aic
        )
        return min(
            (spec._replace(gamma=gamma) for gamma in _GAMMA_GRID), key=compute_aic
        )

    lags = np.ascontiguousarray(
        lag_matrix(values - curves["linear"][:n_obs], _MAX_AR_ORDER)
    )
    ar = tuple(_fit_nested_models(lags[0], lags[1:], range(_MAX_AR_ORDER + 1)))
    base_spec = min(
        (tune(_ModelSpec(period, n_harmonics, ar=coefs)) for coefs in sorted({(), ar})),
        key=compute_aic,
    )
    trend_specs = (
        base_spec._replace(trend=trend, beta=base_spec.alpha * ratio)
        for trend in ("damped", "linear")
        for ratio in _BETA_RATIOS
    )
    best = min([base_spec, *trend_specs], key=compute_aic)

    recurrence = best.recursion()
    state = compute_residuals(best)[::-1] @ propagate_state(
        recurrence.gain, recurrence.transition.T, n_obs
    )
    forecast = (
        curves[best.trend][n_obs:]
        + propagate_state(recurrence.readout, recurrence.transition, horizon) @ state
    )
    return {
        **best._asdict(),
        "forecast": forecast,
        "ar_order": len(best.ar),
        "aic": compute_aic(best),
    }


def forecast_tbats(holdout: DataFrame, period: int, horizon: int) -> DataFrame:
    """Replace each station's ``train`` array with a ``forecast`` array and the selected ``COMPONENTS``."""
    return map_stations(
        holdout,
        lambda train: select_and_forecast(train, period, horizon),
        ["train"],
        _SCHEMA,
    )
