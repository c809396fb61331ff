"""ARMA fitting and forecasting for a single series.

Parameters are estimated by conditional least squares: pre-sample residuals are assumed to be 0.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

from spokeflow.functions.statistics import Z_95
from spokeflow.models.filters import invert_moving_average
from spokeflow.models.regression import lag_matrix, least_squares

INTERVAL_COLUMNS = ("forecast", "lower_bound", "upper_bound")
INTERVAL_SCHEMA = ", ".join(f"{name} array<double>" for name in INTERVAL_COLUMNS)

_MAX_ITERATIONS = 1000
_LINE_SEARCH_STEPS = (1.0, 0.3, 0.1, 0.01)
_AIC_TOLERANCE = 0.1

Fitted = TypeVar("Fitted")


class Fit(NamedTuple):
    """A regression with moving-average errors, with regression coefficients ``weights`` and MA coefficients ``ma``."""

    weights: np.ndarray
    ma: np.ndarray
    residuals: np.ndarray
    mse: float

    @classmethod
    def at(
        cls,
        target: np.ndarray,
        regressors: np.ndarray,
        weights: np.ndarray,
        ma: np.ndarray,
    ) -> "Fit":
        """Compute the residuals and MSE for the given coefficients."""
        residuals = invert_moving_average(target - weights @ regressors, ma)
        return cls(weights, ma, residuals, residuals @ residuals / len(residuals))

    @property
    def aic(self) -> float:
        """The Akaike information criterion, or negative infinity for a perfect fit."""
        if self.mse == 0:
            return -np.inf
        return len(self.residuals) * np.log(self.mse) + 2 * (
            len(self.weights) + len(self.ma) + 1
        )


def enforce_invertibility(ma: np.ndarray) -> np.ndarray:
    """Project explosive roots of the MA polynomial onto the unit circle."""
    roots = np.roots([1.0, *ma])
    if np.abs(roots).max(initial=0.0) <= 1:
        return ma
    return np.poly(roots / np.maximum(np.abs(roots), 1))[1:].real


def _correct_rounding_drift(
    target: np.ndarray, regressors: np.ndarray, fit: Fit
) -> Fit:
    """Apply one step of iterative refinement to the residuals.

    Multiple roots near the unit circle amplify rounding error.
    """
    rounding_error = (
        target
        - fit.weights @ regressors
        - np.convolve(fit.residuals, [1.0, *fit.ma])[: len(target)]
    )
    residuals = fit.residuals + invert_moving_average(rounding_error, fit.ma)
    return fit._replace(residuals=residuals, mse=residuals @ residuals / len(residuals))


def minimise_with_line_search(
    fit: Fitted,
    generate_candidates: Callable[[Fitted, tuple[float, ...]], Iterator[Fitted]],
) -> Fitted:
    """Optimise a fit that has ``residuals`` and an ``mse`` until the AIC improvement is within tolerance.

    ``generate_candidates`` yields fits at decreasing step sizes, and the first with a lower MSE is accepted.
    Raises ``LinAlgError`` if the fit does not converge.
    """
    for _ in range(_MAX_ITERATIONS):
        previous = fit
        fit = next(
            (
                candidate
                for candidate in generate_candidates(previous, _LINE_SEARCH_STEPS)
                if candidate.mse < previous.mse
            ),
            previous,
        )
        if (previous.mse - fit.mse) * len(fit.residuals) <= _AIC_TOLERANCE * fit.mse:
            return fit
    raise np.linalg.LinAlgError(f"the fit has not converged in {_MAX_ITERATIONS} steps")


def compute_jacobian(
    regressors: np.ndarray, residuals: np.ndarray, ma: Sequence[float]
) -> np.ndarray:
    """Return the negative Jacobian of the residuals, with one row per regressor followed by one per MA term."""
    filtered = invert_moving_average(np.vstack([regressors, residuals]), ma)
    return np.vstack(
        [
            filtered[:-1],
            lag_matrix(np.append(np.zeros(len(ma)), filtered[-1]), len(ma))[1:],
        ]
    )


def refine(
    target: np.ndarray, regressors: np.ndarray, weights: np.ndarray, ma: np.ndarray
) -> Fit:
    """Run Gauss-Newton iterations from the given coefficients until the fit converges."""

    def generate_candidates(fit: Fit, step_sizes: tuple[float, ...]) -> Iterator[Fit]:
        jacobian = compute_jacobian(regressors, fit.residuals, fit.ma)
        weight_step, ma_step = np.split(
            least_squares(jacobian @ jacobian.T, jacobian @ fit.residuals),
            [len(weights)],
        )
        for step_size in step_sizes:
            yield Fit.at(
                target,
                regressors,
                fit.weights + step_size * weight_step,
                enforce_invertibility(fit.ma + step_size * ma_step),
            )

    fit = minimise_with_line_search(
        Fit.at(target, regressors, weights, enforce_invertibility(ma)),
        generate_candidates,
    )
    return _correct_rounding_drift(target, regressors, fit) if len(ma) > 1 else fit


def _apply_ar_filter(
    history: np.ndarray, ar: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Apply the AR recursion to ``inputs``, using ``history`` as initial conditions. ``ar`` starts at lag 1."""
    values = np.concatenate([np.zeros(len(ar)), history, inputs])
    start = len(values) - len(inputs)
    for t in range(start, len(values)):
        values[t] += ar[::-1] @ values[t - len(ar) : t]
    return values[start:]


class Outlook(NamedTuple):
    """Point forecasts (``values``) and their impulse ``responses`` to a unit shock at the first step."""

    values: np.ndarray
    responses: np.ndarray

    @classmethod
    def of(
        cls,
        history: np.ndarray,
        ar: np.ndarray,
        residuals: Sequence[float],
        ma: Sequence[float],
        covariate_effects: np.ndarray,
    ) -> "Outlook":
        """Forecast a series with future residuals set to 0, adding ``covariate_effects`` at each step."""
        horizon = len(covariate_effects)
        ma_kernel = np.concatenate([[1.0], ma, np.zeros(horizon)])
        recent_residuals = residuals[-len(ma_kernel) :]
        ma_effects = np.convolve(recent_residuals, ma_kernel)[len(recent_residuals) :][
            :horizon
        ]
        return cls(
            _apply_ar_filter(history, ar, covariate_effects + ma_effects),
            _apply_ar_filter(np.zeros(0), ar, ma_kernel[:horizon]),
        )

    def integrated(self, last_values: np.ndarray) -> "Outlook":
        """Invert differencing at lag ``len(last_values)`` to get the forecast of the undifferenced series."""
        lag, horizon = len(last_values), len(self.values)

        def integrate(initial_values: np.ndarray, diffs: np.ndarray) -> np.ndarray:
            cycles = np.concatenate(
                [initial_values, diffs, np.zeros(-horizon % lag)]
            ).reshape(-1, lag)
            return cycles.cumsum(axis=0).ravel()[lag : lag + horizon]

        return Outlook(
            integrate(last_values, self.values),
            integrate(np.zeros(lag), self.responses),
        )

    def with_intervals(self, mse: float) -> dict[str, np.ndarray]:
        """Return the point forecasts and 95% prediction intervals, keyed by ``INTERVAL_COLUMNS``."""
        margin = Z_95 * np.sqrt(mse * np.cumsum(self.responses**2))
        return dict(
            zip(
                INTERVAL_COLUMNS,
                (self.values, self.values - margin, self.values + margin),
            )
        )
