"""Forward pass, backpropagation and Adam updates for a small ReLU network on a single shard."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

BATCH_ROWS = 200
# Adam's beta1 and beta2 (moment decay rates) and epsilon (prevents division by zero).
MEAN_DECAY, SQUARE_DECAY, GUARD = 0.9, 0.999, 1e-8
# Parameters and moments below these magnitudes are flushed to zero. Those of dead units would
# otherwise decay into subnormal floats, which are very slow to process.
FLUSH_TO_ZERO_THRESHOLDS = np.float32([[1e-9], [1e-16], [1e-30]])


class Network(NamedTuple):
    """A single-output ReLU network with the given layer widths (input first) and flat parameters.

    Calling it returns the log-odds of class 1. For training, ``parameters`` may instead stack
    several networks, one per row.
    """

    widths: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def initial(cls, widths: Sequence[int], seed: int) -> "Network":
        """Create a network with Glorot uniform initialisation (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(seed)
        layer_params = [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) * np.sqrt(6 / (fan_in + fan_out))
            for fan_in, fan_out in pairwise(widths)
        ]
        return cls(widths, np.concatenate(layer_params))

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's parameters: a row of weights per input, then the biases."""
        offsets = np.cumsum(
            [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths)]
        )
        blocks = zip(np.split(self.parameters, offsets[:-1], axis=-1), self.widths[1:])
        return [block.reshape(*block.shape[:-1], -1, width) for block, width in blocks]

    def __call__(self, points: np.ndarray, matmul=np.matmul) -> np.ndarray:
        for depth, layer in enumerate(self.layers()):
            points = matmul(
                np.maximum(points, 0, out=points) if depth else points, layer[:-1]
            )
            points += layer[-1]
        return points[:, 0]


class Backpropagation:
    """Computes a network's mini-batch gradients, reusing buffers across batches."""

    def __init__(self, network: Network):
        self.gradient = np.zeros_like(network.parameters)
        self._layers = network.layers()
        self._slopes = Network(network.widths, self.gradient).layers()
        self._size = None

    def run(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Store the gradient of the batch's mean log-loss in ``gradient`` and return the logits."""
        if (batch_size := len(labels)) != self._size:
            self._allocate(batch_size)
        inputs, layers = self._inputs, self._layers
        self._units[0][:] = points
        for depth in range(1, len(layers)):
            np.matmul(inputs[depth - 1], layers[depth - 1], out=self._units[depth])
            np.maximum(inputs[depth], self._zeros[depth], out=inputs[depth])
        logits = (inputs[-1] @ layers[-1])[..., 0]
        delta = ((np.tanh(logits / 2) + (1 - 2 * labels)) / (2 * batch_size))[..., None]
        for depth in reversed(range(len(layers))):
            np.matmul(inputs[depth].mT, delta, out=self._slopes[depth])
            if depth:
                weights = layers[depth][..., :-1, :].mT
                if depth == len(layers) - 1:
                    self._output[..., :1], delta = delta, self._output
                    self._output_weights[..., :1, :], weights = (
                        weights,
                        self._output_weights,
                    )
                # Reuse the layer's input buffer for the deltas to halve the CPU cache footprint.
                relu_mask = np.greater(inputs[depth], 0, out=self._active[depth])
                delta = np.matmul(delta, weights, out=self._units[depth])
                inputs[depth] *= relu_mask
        return logits

    def _allocate(self, batch_size: int) -> None:
        self._size, stack_shape, dtype = (
            batch_size,
            self.gradient.shape[:-1],
            self.gradient.dtype,
        )
        # Each layer's input ends in a constant 1, so a single matmul applies weights and biases.
        self._inputs = [
            np.ones((*stack_shape, batch_size, layer.shape[-2]), dtype)
            for layer in self._layers
        ]
        self._inputs[0] = np.ones(self._inputs[0].shape[-2:], dtype)
        self._units = [buffer[..., :-1] for buffer in self._inputs]
        self._zeros = [np.zeros(buffer.shape[-2:], dtype) for buffer in self._inputs]
        self._active = [np.empty(buffer.shape, bool) for buffer in self._inputs]
        # NumPy's matmul is slow on a single column, so pad the output deltas with a zero column.
        self._output = np.zeros((*stack_shape, batch_size, 2), dtype)
        self._output_weights = np.zeros(
            (*stack_shape, 2, self._units[-1].shape[-1]), dtype
        )


def run_adam(
    widths: Sequence[int],
    state: np.ndarray,
    points: np.ndarray,
    labels: np.ndarray,
    alpha: ArrayLike,
    learning_rate: ArrayLike,
    earlier_steps: float,
) -> np.ndarray:
    """Train with mini-batch Adam (Kingma and Ba, 2015) and return the summed regularised loss.

    ``state`` holds the parameters and Adam's two moments (as exponentially decayed sums), and is
    updated in place. Each of the three may have one row per network, in which case each network
    has its own ``alpha``, ``learning_rate`` and loss.
    """
    parameters, first_moment, second_moment = state
    backpropagation = Backpropagation(Network(widths, parameters))
    gradient = backpropagation.gradient
    l2_coefs = np.zeros_like(parameters)
    for layer in Network(widths, l2_coefs).layers():
        layer[..., :-1, :] = np.expand_dims(alpha, (-1, -2)) / BATCH_ROWS
    learning_rate = np.expand_dims(learning_rate, -1)
    points = points.astype(state.dtype)
    labels = labels.astype(state.dtype)
    logits, penalties = np.empty((2, *parameters.shape[:-1], len(labels)))
    scratch = np.empty_like(parameters)
    for step, start in enumerate(range(0, len(labels), BATCH_ROWS), 1):
        batch = slice(start, start + BATCH_ROWS)
        logits[..., batch] = backpropagation.run(points[batch], labels[batch])
        l2_gradient = np.multiply(l2_coefs, parameters, out=scratch)
        penalties[..., batch] = np.vecdot(l2_gradient, parameters, keepdims=True)
        gradient += l2_gradient
        first_moment *= MEAN_DECAY
        first_moment += gradient
        second_moment *= SQUARE_DECAY
        second_moment += np.square(gradient, out=gradient)
        global_step = earlier_steps + step
        mean_correction = (1 - MEAN_DECAY**global_step) / (1 - MEAN_DECAY)
        rms_correction = ((1 - SQUARE_DECAY**global_step) / (1 - SQUARE_DECAY)) ** 0.5
        step_size = (learning_rate * rms_correction / mean_correction).astype(
            state.dtype
        )
        denominator = np.add(
            np.sqrt(second_moment, out=scratch), GUARD * rms_correction, out=scratch
        )
        parameters -= np.divide(
            np.multiply(step_size, first_moment, out=gradient),
            denominator,
            out=gradient,
        )
        if step % 16 == 1:
            state *= (np.abs(state).reshape(3, -1) > FLUSH_TO_ZERO_THRESHOLDS).reshape(
                state.shape
            )
    return (np.logaddexp(0, (1 - 2 * labels) * logits) + penalties / 2).sum(axis=-1)
