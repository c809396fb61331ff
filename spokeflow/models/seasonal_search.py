"""Stepwise order selection by AIC for multiplicative seasonal ARMA models with exogenous regressors.

With backshift operator B and season length s, a candidate model for the differenced series z is::

    (1 - ar(B)) (1 - sar(B^s)) z = (1 + ma(B)) (1 + sma(B^s)) e + beta @ regressors

Presample values and residuals are treated as 0, so every candidate is scored on the full series.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spokeflow.models.arma import (
    Outlook,
    minimise_with_line_search,
    enforce_invertibility,
)
from spokeflow.models.filters import invert_moving_average
from spokeflow.models.regression import least_squares

TERMS = ("ar", "ma", "sar", "sma")
TERMS_SCHEMA = ", ".join(f"{name} array<double>" for name in TERMS)
NO_TERMS = np.zeros(0)

Orders = tuple[int, int, int, int]


class Weights(NamedTuple):
    """The coefficients of a candidate model."""

    ar: np.ndarray = NO_TERMS
    ma: np.ndarray = NO_TERMS
    sar: np.ndarray = NO_TERMS
    sma: np.ndarray = NO_TERMS
    beta: np.ndarray = NO_TERMS

    @property
    def orders(self) -> Orders:
        """The orders of the four lag polynomials."""
        return tuple(map(len, self[:4]))

    def resized(self, orders: Orders) -> "Weights":
        """Truncate or zero-pad the coefficients to warm-start a fit with neighbouring orders."""
        return Weights(
            *(
                np.append(coefficients, 0.0)[:order]
                for coefficients, order in zip(self, orders)
            ),
            self.beta,
        )


class Candidate(NamedTuple):
    """Fitted coefficients with their residuals and MSE."""

    weights: Weights
    residuals: np.ndarray
    mse: float


def _lag_polynomial(weights: np.ndarray, step: int = 1) -> np.ndarray:
    polynomial = np.zeros(len(weights) * step + 1)
    polynomial[::step] = 1.0, *weights
    return polynomial


def _lags(values: np.ndarray, n_lags: int, step: int = 1) -> np.ndarray:
    rows = np.zeros((n_lags, len(values)))
    for lag, row in enumerate(rows, 1):
        row[lag * step :] = values[: -lag * step]
    return rows


class SeasonalSeries(NamedTuple):
    """A seasonal series to fit. Candidates with an MSE at or below ``perfect_mse`` have no AIC and rank first."""

    values: np.ndarray
    regressors: np.ndarray
    season: int
    perfect_mse: float = 0.0

    def aic(self, candidate: Candidate) -> float | None:
        """Return the Akaike information criterion, or None for a perfect fit."""
        if candidate.mse <= self.perfect_mse:
            return None
        return len(self.values) * np.log(candidate.mse) + 2 * (
            sum(map(len, candidate.weights)) + 1
        )

    def evaluate(self, weights: Weights) -> Candidate:
        """Compute the residuals and MSE for the given coefficients."""
        ar_filtered = self._less(
            self._less(self.values, weights.sar, self.season), weights.ar
        )
        residuals = self._undo_echoes(
            ar_filtered - weights.beta @ self.regressors, weights.ma, weights.sma
        )
        return Candidate(weights, residuals, residuals @ residuals / len(residuals))

    def linear_fits(self, fixed_weights: Weights, max_ar: int) -> list[Candidate]:
        """Fit ``beta`` and ``ar`` by least squares for each AR order up to ``max_ar``, holding other terms fixed."""
        target = self._less(self.values, fixed_weights.sar, self.season)
        filtered = self._undo_echoes(
            np.vstack([self.regressors, target]), fixed_weights.ma, fixed_weights.sma
        )
        design = np.vstack([filtered[:-1], _lags(filtered[-1], max_ar)])
        n_regressors = len(self.regressors)
        gram = design @ design.T
        moments = design @ filtered[-1]
        solutions = (
            least_squares(gram[:n, :n], moments[:n])
            for n in range(n_regressors, len(design) + 1)
        )
        return [
            self.evaluate(
                fixed_weights._replace(
                    beta=solution[:n_regressors], ar=solution[n_regressors:]
                )
            )
            for solution in solutions
        ]

    def refine(self, initial_weights: Weights) -> Candidate | None:
        """Run Gauss-Newton on all coefficients until convergence. Return None if the fit fails."""

        def propose_candidates(
            candidate: Candidate, step_sizes: tuple[float, ...]
        ) -> Iterator[Candidate]:
            jacobian = self._slopes(candidate)
            weights = candidate.weights
            direction = least_squares(
                jacobian @ jacobian.T, jacobian @ candidate.residuals
            )
            deltas = np.split(direction, np.cumsum(weights.orders))
            for step_size in step_sizes:
                yield self._stable(
                    Weights(
                        *(
                            coefficients + step_size * delta
                            for coefficients, delta in zip(weights, deltas)
                        )
                    )
                )

        try:
            return minimise_with_line_search(
                self._stable(initial_weights), propose_candidates
            )
        except np.linalg.LinAlgError:
            return None

    def search(
        self, initial_candidates: list[Candidate], max_orders: Orders
    ) -> list[Candidate]:
        """Greedily search neighbouring orders from the best initial candidate. Return all candidates, best first.

        During the search, the regressors are collapsed into one linear combination using the initial ``beta`` to
        avoid filtering each of them at every step. The best candidate is then refitted with the full regressor set.
        """
        candidates = sorted(initial_candidates, key=self._rank)
        beta, visited = candidates[0].weights.beta, set()
        collapsed_series = (
            self._replace(regressors=beta[None, :] @ self.regressors)
            if len(beta) > 1
            else self
        )

        def try_improve(orders: Orders, initial_weights: Weights) -> Weights | None:
            visited.add(orders)
            if not (
                candidate := collapsed_series.refine(initial_weights.resized(orders))
            ):
                return None
            full_weights = (
                candidate.weights._replace(beta=candidate.weights.beta * beta)
                if len(beta) > 1
                else candidate.weights
            )
            candidates.append(candidate._replace(weights=full_weights))
            return (
                candidate.weights
                if min(candidates, key=self._rank) is candidates[-1]
                else None
            )

        current = (
            candidates[0].weights._replace(beta=np.ones(1))
            if len(beta) > 1
            else candidates[0].weights
        )
        current = try_improve(current.orders, current) or current
        while current:
            unvisited = (
                orders
                for orders in _neighbouring_orders(current.orders, max_orders)
                if orders not in visited
            )
            current = next(
                filter(None, (try_improve(orders, current) for orders in unvisited)),
                None,
            )
        if len(beta) > 1 and (
            refitted := self.refine(min(candidates, key=self._rank).weights)
        ):
            candidates.append(refitted)
        return sorted(candidates, key=self._rank)

    def outlook(self, candidate: Candidate, future_regressors: np.ndarray) -> Outlook:
        """Forecast the time steps covered by ``future_regressors``, assuming future residuals are 0."""
        ar, ma, sar, sma, beta = candidate.weights
        expanded_ar = -np.convolve(
            _lag_polynomial(-ar), _lag_polynomial(-sar, self.season)
        )[1:]
        expanded_ma = np.convolve(
            _lag_polynomial(ma), _lag_polynomial(sma, self.season)
        )[1:]
        return Outlook.of(
            self.values,
            expanded_ar,
            candidate.residuals,
            expanded_ma,
            beta @ future_regressors,
        )

    def _rank(self, candidate: Candidate) -> tuple[float, int]:
        aic = self.aic(candidate)
        return -np.inf if aic is None else aic, sum(candidate.weights.orders)

    @staticmethod
    def _less(values: np.ndarray, weights: np.ndarray, step: int = 1) -> np.ndarray:
        return values - weights @ _lags(values, len(weights), step)

    def _stable(self, weights: Weights) -> Candidate:
        return self.evaluate(
            weights._replace(
                ma=enforce_invertibility(weights.ma),
                sma=enforce_invertibility(weights.sma),
            )
        )

    def _undo_echoes(
        self, rows: np.ndarray, ma: np.ndarray, sma: np.ndarray
    ) -> np.ndarray:
        """Apply both inverse MA filters. The seasonal filter runs separately for each position in the season."""
        rows = invert_moving_average(rows, ma)
        if not len(sma):
            return rows
        *batch_shape, length = rows.shape
        seasons = np.zeros((*batch_shape, -(-length // self.season), self.season))
        seasons.reshape(*batch_shape, -1)[..., :length] = rows
        return (
            invert_moving_average(seasons.swapaxes(-1, -2), sma)
            .swapaxes(-1, -2)
            .reshape(*batch_shape, -1)[..., :length]
        )

    def _slopes(self, candidate: Candidate) -> np.ndarray:
        """Return the negative Jacobian of the residuals, with one row per coefficient."""
        (ar, ma, sar, sma, _), residuals, season_length = (
            candidate.weights,
            candidate.residuals,
            self.season,
        )
        partially_filtered = self._less(self.values, sar, season_length), self._less(
            self.values, ar
        )
        filtered = self._undo_echoes(
            np.vstack([*partially_filtered, self.regressors]), ma, sma
        )
        return np.vstack(
            [
                _lags(filtered[0], len(ar)),
                _lags(invert_moving_average(residuals, ma), len(ma)),
                _lags(filtered[1], len(sar), season_length),
                _lags(
                    self._undo_echoes(residuals, NO_TERMS, sma), len(sma), season_length
                ),
                filtered[2:],
            ]
        )


def _neighbouring_orders(orders: Orders, max_orders: Orders) -> Iterator[Orders]:
    for offset in (1, -1):
        for index, (order, max_order) in enumerate(zip(orders, max_orders)):
            if 0 <= order + offset <= max_order:
                yield *orders[:index], order + offset, *orders[index + 1 :]
