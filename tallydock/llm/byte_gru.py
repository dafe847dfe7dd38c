"""A bidirectional GRU (Cho et al., 2014) for per-byte classification of batches of windows.

Windows are the columns of a ``(steps, batch_size)`` array of bytes, padded with ``PAD_TOKEN``.
"""

from dataclasses import dataclass

import numpy as np

PAD_TOKEN = 256


@dataclass(frozen=True)
class GruDirection:
    """Weights for one GRU direction. The first axis of each array indexes the reset gate, update gate and candidate."""

    by_byte: np.ndarray
    by_state: np.ndarray

    def read(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden states, ``(steps, batch_size, hidden_size)``. ``cache`` collects activations for `gradients`."""
        input_weights = self.by_byte.copy()
        # Force the update gate to 0 on padding so that the hidden state carries over unchanged.
        input_weights[1, PAD_TOKEN] = -1e4
        states = np.zeros(
            (len(windows) + 1, windows.shape[1], input_weights.shape[2]),
            input_weights.dtype,
        )
        for step, tokens in enumerate(windows):
            prev_state = states[step]
            next_state = states[step + 1]
            recurrent = prev_state @ self.by_state
            activations = input_weights.take(tokens, axis=1)
            gates, candidate = activations[:2], activations[2]
            gates += recurrent[:2]
            # (tanh(x) + 1) / 2 equals sigmoid(2x) and is cheaper to compute.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * recurrent[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= gates[1]
            next_state += prev_state
            if cache is not None:
                cache.append((prev_state, activations, recurrent[2]))
        return states[1:]

    def gradients(
        self, windows: np.ndarray, cache: list, state_grads: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of ``by_byte`` and ``by_state`` using backpropagation through time."""
        preactivation_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
        recurrent_weight_grads = np.zeros_like(self.by_state)
        grad_from_next = 0
        for step in reversed(range(len(windows))):
            prev_state, (reset, update, candidate), recurrent = cache[step]
            grad_state = state_grads[step] + grad_from_next
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - prev_state) * 2 * update * (1 - update)
            )
            grad_reset = grad_candidate * recurrent * 2 * reset * (1 - reset)
            preactivation_grads[:, step] = grad_reset, grad_update, grad_candidate
            grad_recurrent = np.stack([grad_reset, grad_update, grad_candidate * reset])
            recurrent_weight_grads += prev_state.T @ grad_recurrent
            grad_from_next = grad_state * (1 - update) + (
                grad_recurrent @ self.by_state.mT
            ).sum(0)
        hidden_size = self.by_byte.shape[2]
        weight_indices = (
            windows[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
        ).ravel()
        input_weight_grads = [
            np.bincount(weight_indices, grads.ravel(), (PAD_TOKEN + 1) * hidden_size)
            for grads in preactivation_grads
        ]
        return [
            np.array(input_weight_grads, recurrent_weight_grads.dtype).reshape(
                self.by_byte.shape
            ),
            recurrent_weight_grads,
        ]


@dataclass(frozen=True)
class Network:
    """Forward and backward GRUs with a softmax output layer over their hidden states."""

    forward: GruDirection
    backward: GruDirection
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> "Network":
        """Create a network initialised with small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / hidden_size**0.5, shape).astype(dtype)

        forward, backward = (
            GruDirection(
                init_weights(3, PAD_TOKEN + 1, hidden_size),
                init_weights(3, hidden_size, hidden_size),
            )
            for _ in range(2)
        )
        return cls(
            forward,
            backward,
            init_weights(2, num_classes, hidden_size),
            init_weights(num_classes, 1),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The weight arrays, in the same order as the result of `gradients`."""
        return [
            *vars(self.forward).values(),
            *vars(self.backward).values(),
            self.output,
            self.bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per position, ``(num_classes, steps, batch_size)``, with 0 at padding."""
        return self._softmax(
            windows, self.forward.read(windows), self.backward.read(windows[::-1])[::-1]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy over non-padding bytes, given a label per position."""
        forward_cache, backward_cache = [], []
        states = (
            self.forward.read(windows, forward_cache),
            self.backward.read(windows[::-1], backward_cache)[::-1],
        )
        valid_mask = windows != PAD_TOKEN
        grad_logits = self._softmax(windows, *states)
        grad_logits -= (
            np.arange(len(grad_logits))[:, None, None] == labels
        ) & valid_mask
        grad_logits /= np.count_nonzero(valid_mask)
        grad_forward, grad_backward = (
            np.tensordot(grad_logits, weights, (0, 0)) for weights in self.output
        )
        return [
            *self.forward.gradients(windows, forward_cache, grad_forward),
            *self.backward.gradients(
                windows[::-1], backward_cache, grad_backward[::-1]
            ),
            np.stack([np.tensordot(grad_logits, state, 2) for state in states]),
            grad_logits.sum((1, 2))[:, None],
        ]

    def _softmax(
        self,
        windows: np.ndarray,
        forward_states: np.ndarray,
        backward_states: np.ndarray,
    ) -> np.ndarray:
        scores = self.output[0] @ forward_states.mT
        scores += self.output[1] @ backward_states.mT
        scores += self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PAD_TOKEN) / scores.sum(1))[:, None]
        return scores.swapaxes(0, 1)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._slots = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to each parameter array."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
