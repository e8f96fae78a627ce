"""A linear-chain conditional random field that tags each token as inside or outside a span."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa

SLOT_BITS = 21
_LOG_LIMIT = 30.0
# Initial AdaGrad accumulator value. It damps updates to rare features, so that features shared
# across words are learned before word-specific ones.
_DAMPING = 20.0


@dataclass(frozen=True)
class Chains:
    """Concatenated token sequences.

    ``slots`` has one row of weight indices per feature; ``bounds`` holds the sequence boundaries.
    """

    slots: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, bounds: np.ndarray) -> "Chains":
        """Build chains from one row of 64-bit hashes per feature."""
        return cls((hashes >> (64 - SLOT_BITS)).astype(np.int32), bounds)

    def compacted(self) -> tuple[np.ndarray, "Chains"]:
        """Dictionary-encode the slots and return the distinct slots and the re-indexed chains."""
        encoded = pa.array(self.slots.ravel()).dictionary_encode()
        indices = encoded.indices.to_numpy().reshape(self.slots.shape)
        return encoded.dictionary.to_numpy(), Chains(indices, self.bounds)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores each in-span token by its feature ``weights`` plus a transition weight.

    ``transitions`` holds the weights for entering a span and for staying in one, in that order.
    Tokens outside a span score 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Chains, np.ndarray]],
        epochs: int = 6,
        min_steps: int = 150,
        learning_rate: float = 0.8,
        l2_penalty: float = 0.1,
    ) -> "ChainCrf":
        """Maximise the L2-penalised likelihood with AdaGrad, processing tagged batches in order."""
        crf = cls(np.zeros(1 << SLOT_BITS, np.float32), np.full(2, -6.0))
        grad_sq_sum = np.full(len(crf.weights), _DAMPING, np.float32)
        transition_grad_sq_sum = np.full(2, _DAMPING)
        batches = [(*chains.compacted(), tags) for chains, tags in batches]
        for slots, chains, tags in islice(
            cycle(batches), max(epochs * len(batches), min_steps)
        ):
            weights = crf.weights[slots]
            grad, transition_grad = cls(weights, crf.transitions).gradient(chains, tags)
            grad = grad + l2_penalty / len(batches) * weights
            grad_sq_sum[slots] = updated_sq_sum = grad_sq_sum[slots] + grad**2
            transition_grad_sq_sum += transition_grad**2
            crf.weights[slots] = weights - learning_rate * grad / np.sqrt(
                updated_sq_sum
            )
            crf.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
        return crf

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probabilities of being inside a span and of continuing a span.

        With two tags, each forward or backward message is a scalar: the odds of inside to outside.
        """
        scores = self.weights.take(chains.slots).sum(axis=0, dtype=np.float64)
        emissions = np.exp(scores.clip(-_LOG_LIMIT, _LOG_LIMIT))
        enter, stay = np.exp(self.transitions)
        transition_mask = np.ones(len(emissions) + 1)
        transition_mask[chains.bounds] = 0
        fwd_mask = transition_mask[:-1]
        bwd_mask = transition_mask[:0:-1]
        bwd_emissions = emissions[::-1]
        forward = _solve_recurrence(
            emissions * stay * fwd_mask, emissions * enter, fwd_mask
        )
        backward = _solve_recurrence(
            bwd_emissions * stay * bwd_mask, bwd_emissions, enter * bwd_mask
        )[::-1]
        odds = forward * backward / emissions
        p_inside = odds / (1 + odds)
        stay_weight = stay * np.roll(forward, 1) * fwd_mask
        return p_inside, p_inside * stay_weight / (enter + stay_weight)

    def gradient(
        self, chains: Chains, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the weights and the transitions."""
        p_inside, p_continue = self.marginals(chains)
        is_continuation = np.append(tags & np.roll(tags, 1), False)
        is_continuation[chains.bounds] = False
        residuals = p_inside - tags
        stay_grad = p_continue.sum() - is_continuation.sum()
        weight_grad = np.bincount(
            chains.slots.ravel(), np.tile(residuals, len(chains.slots))
        )
        return weight_grad, np.array([residuals.sum() - stay_grad, stay_grad])


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t - 1] + b[t]) / (c[t] * x[t - 1] + 1)`` from ``x[-1] = 0``.

    Two steps compose into one of the same form, so recursive halving replaces a per-token loop.
    """
    values, n_paired = b.copy(), len(b) // 2 * 2
    if n_paired:
        (a1, b1, c1), (a2, b2, c2) = (
            [x[start:n_paired:2] for x in (a, b, c)] for start in (0, 1)
        )
        scale = 1 / (c2 * b1 + 1)
        values[1::2] = _solve_recurrence(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        previous = values[1:-1:2]
        values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values
