"""Linear innovations state space filters, evaluated in blocks of time steps.

Exponential smoothing, moving-average terms and trigonometric seasonality share the same recurrence
(Hyndman et al., *Forecasting with Exponential Smoothing*, 2008)::

    error = value - readout @ state
    state = transition @ state + gain * error

The recurrence is linear, so each block is a single matrix product, which avoids a per-hour Python loop.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spokeflow.models.regression import lag_matrix

_BLOCK_SIZE = 32
_DECAY_TOLERANCE = 1e-18


def propagate_state(
    initial_state: np.ndarray, transition: np.ndarray, length: int
) -> np.ndarray:
    """Return the rows ``initial_state @ transition**k`` for k from 0 to ``length - 1``."""
    states = initial_state[None, :]
    while len(states) < length:
        states = np.vstack([states, states[: length - len(states)] @ transition])
        transition = transition @ transition
    return states


class LinearRecurrence(NamedTuple):
    """The transition matrix, gain vector and readout vector of the recurrence in the module docstring."""

    transition: np.ndarray
    gain: np.ndarray
    readout: np.ndarray

    def block(self, length: int) -> np.ndarray:
        """Return the matrix mapping the row vector [values, state] to [errors, state] after ``length`` steps."""
        closed_loop = self.transition - np.outer(self.gain, self.readout)
        observability = propagate_state(self.readout, closed_loop, length)
        impulse_response = np.concatenate(
            [np.zeros(length - 1), [1.0], -observability[:-1] @ self.gain]
        )
        matrix = np.empty((length + len(closed_loop),) * 2)
        matrix[:length, :length] = lag_matrix(impulse_response, length - 1)
        matrix[:length, length:] = propagate_state(self.gain, closed_loop.T, length)[
            ::-1
        ]
        matrix[length:, :length] = -observability.T
        matrix[length:, length:] = np.linalg.matrix_power(closed_loop.T, length)
        return matrix

    def errors(self, values: np.ndarray) -> np.ndarray:
        """Compute one-step-ahead errors along the last axis of ``values``, starting from a zero state."""
        *batch_shape, length = values.shape
        blocks = np.zeros((*batch_shape, -(-length // _BLOCK_SIZE), _BLOCK_SIZE))
        blocks.reshape(*batch_shape, -1)[..., :length] = values
        input_matrix, state_matrix = np.split(self.block(_BLOCK_SIZE), [_BLOCK_SIZE])
        states = blocks @ input_matrix[:, _BLOCK_SIZE:]
        transition_power = state_matrix[:, _BLOCK_SIZE:]
        offset = 1
        # Prefix scan: each pass doubles the number of blocks accumulated into a block's final state.
        while (
            offset < states.shape[-2]
            and np.abs(transition_power).max() > _DECAY_TOLERANCE
        ):
            states[..., offset:, :] += states[..., :-offset, :] @ transition_power
            transition_power = transition_power @ transition_power
            offset = offset * 2
        errors = blocks @ input_matrix[:, :_BLOCK_SIZE]
        errors[..., 1:, :] += states[..., :-1, :] @ state_matrix[:, :_BLOCK_SIZE]
        return errors.reshape(*batch_shape, -1)[..., :length]


def invert_moving_average(values: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Solve ``e[t] = values[t] - sum(weights[j] * e[t - 1 - j])``, with presample ``e`` set to 0."""
    order = len(weights)
    if not order:
        return values
    return LinearRecurrence(
        np.eye(order, k=-1), np.eye(order)[0], np.asarray(weights, float)
    ).errors(values)
