"""A small feedforward neural network forecaster for each station.

The network has one hidden layer. Its inputs are hourly covariates, time-of-day and weekend features,
and a moving average of the station's values for the same hour of week. All are known months ahead, so
long-horizon forecasts are not recursive. The end of the training period is held out for checkpoint selection.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from spokeflow.functions.times import HOURS_PER_DAY, HOURS_PER_WEEK
from spokeflow.models.per_station import map_stations
from spokeflow.models.regression import harmonics
from spokeflow.operators.series import StationSeries
from spokeflow.periods import Period

STATE_SCHEMA = (
    "weights array<float>, center double, spread double, memory array<double>, "
    "best_epoch int, epochs int, holdout_mse double"
)
_EWMA_ALPHA = 0.04
_DAILY_HARMONICS = 6
_MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters."""

    hidden: int = 20
    max_epochs: int = 50
    patience: int = 4
    batch_hours: int = 512
    learning_rate: float = 0.003
    weight_decay: float = 0.3
    holdout_share: float = 0.1
    seed: int = 42


def _build_shared_inputs(covariates: np.ndarray, train_period: Period) -> np.ndarray:
    """Build hourly inputs, standardised on the training period. The last column is reserved for the station's EWMA."""
    hour_of_week = (
        np.arange(len(covariates))
        + train_period.first.weekday() * HOURS_PER_DAY
        + train_period.first.hour
    )
    is_weekend = hour_of_week % HOURS_PER_WEEK >= 5 * HOURS_PER_DAY
    inputs = np.column_stack(
        [
            covariates,
            harmonics(hour_of_week, HOURS_PER_DAY, _DAILY_HARMONICS).T,
            is_weekend,
        ]
    )
    train_inputs = inputs[: train_period.n_hours]
    # Zero out features that are constant in training, and clip outliers such as snowfall so they don't dominate.
    std = np.where(np.ptp(train_inputs, axis=0) > 0, train_inputs.std(axis=0), np.inf)
    z_scores = np.clip(
        (inputs - train_inputs.mean(axis=0)) / std, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
    )
    return np.ascontiguousarray(
        np.column_stack([z_scores, np.ones(len(inputs)), np.zeros(len(inputs))]),
        np.float32,
    )


def _weekly_ewma(values: np.ndarray) -> np.ndarray:
    """Return the scaled EWMA of the same hour in previous weeks, extending one week past the end of the series."""
    ewma = np.zeros(len(values) + HOURS_PER_WEEK)
    for start in range(0, len(values), HOURS_PER_WEEK):
        week = slice(start, min(start + HOURS_PER_WEEK, len(values)))
        ewma[week.start + HOURS_PER_WEEK : week.stop + HOURS_PER_WEEK] = ewma[
            week
        ] + _EWMA_ALPHA * (values[week] - ewma[week])
    return ewma / (ewma.std() or 1.0)


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return hidden activations and outputs. The last row of ``weights`` is the output layer."""
    hidden = np.maximum(inputs @ weights[:-1], 0)
    return hidden, hidden @ weights[-1]


def _gradient(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    hidden, outputs = _forward(weights, inputs)
    output_grad = (outputs - targets) / len(targets)
    return np.vstack(
        [
            inputs.T @ (output_grad[:, None] * (hidden > 0)) * weights[-1],
            output_grad @ hidden,
        ]
    )


def _train_epochs(
    inputs: np.ndarray, targets: np.ndarray, config: TrainingConfig
) -> Iterator[np.ndarray]:
    """Yield the initial weights, which predict the mean, then the weights after each AdamW epoch."""
    rng = np.random.default_rng(config.seed)
    weights = np.zeros((inputs.shape[1] + 1, config.hidden), np.float32)
    weights[:-1] = rng.normal(0, 0.5 / np.sqrt(inputs.shape[1]), weights[:-1].shape)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    steps = 0
    yield weights
    for _ in range(config.max_epochs):
        for batch in np.array_split(
            rng.permutation(len(targets)), math.ceil(len(targets) / config.batch_hours)
        ):
            gradient = _gradient(weights, inputs.take(batch, axis=0), targets[batch])
            steps += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**steps)
                / (np.sqrt(second_moment / (1 - 0.999**steps)) + 1e-8)
            )
            weights = weights - config.learning_rate * (
                direction + config.weight_decay * weights
            )
        yield weights


def _train_with_early_stopping(
    inputs: np.ndarray, targets: np.ndarray, config: TrainingConfig
) -> dict:
    """Train until the holdout loss has not improved for ``patience`` epochs."""
    n_train = len(targets) - max(1, int(len(targets) * config.holdout_share))
    best = {"holdout_mse": np.inf}
    for epoch, weights in enumerate(
        _train_epochs(inputs[:n_train], targets[:n_train], config)
    ):
        _, outputs = _forward(weights, inputs[n_train:])
        loss = float(np.mean((outputs - targets[n_train:]) ** 2))
        if loss < best["holdout_mse"]:
            best = {
                "weights": weights.ravel(),
                "best_epoch": epoch,
                "holdout_mse": loss,
            }
        if epoch == best["best_epoch"] + config.patience:
            break
    return {**best, "epochs": epoch}


def train_networks(
    series: StationSeries, covariates: Broadcast, config: TrainingConfig
) -> DataFrame:
    """Train a network per station and return its best checkpoint. ``covariates`` start at the series' first hour."""
    train_period = series.period

    def build_training_inputs() -> np.ndarray:
        return _build_shared_inputs(
            covariates.value[: train_period.n_hours], train_period
        )

    def train(inputs: np.ndarray, balances: np.ndarray) -> dict:
        mean, std = balances.mean(), balances.std() or 1.0
        targets = (balances - mean) / std
        inputs[:, -1], next_week_ewma = np.split(
            _weekly_ewma(targets), [-HOURS_PER_WEEK]
        )
        best = _train_with_early_stopping(inputs, targets.astype(np.float32), config)
        best["holdout_mse"] *= std**2
        return {**best, "center": mean, "spread": std, "memory": next_week_ewma}

    return map_stations(
        series.frame, train, ["balances"], STATE_SCHEMA, setup=build_training_inputs
    )


def forecast_networks(
    checkpoints_df: DataFrame, covariates: Broadcast, train_period: Period
) -> DataFrame:
    """Add a ``forecast`` array for the hours covered by ``covariates`` after the training period."""

    def build_future_inputs() -> np.ndarray:
        return _build_shared_inputs(covariates.value, train_period)[
            train_period.n_hours :
        ]

    def forecast(
        inputs: np.ndarray,
        weights: np.ndarray,
        mean: float,
        std: float,
        ewma: np.ndarray,
    ) -> dict:
        inputs[:, -1] = np.resize(ewma, len(inputs))
        _, outputs = _forward(weights.reshape(inputs.shape[1] + 1, -1), inputs)
        return {"forecast": mean + std * outputs}

    state_cols = ["weights", "center", "spread", "memory"]
    return map_stations(
        checkpoints_df,
        forecast,
        state_cols,
        "forecast array<double>",
        setup=build_future_inputs,
    )
