"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016), in NumPy.

Arrays have shape (position, feature, window), so each time step is vectorized across windows.
Tags use the BIO scheme: 0 is outside, and kind k has begin tag 2k + 1 and inside tag 2k + 2.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Symbols below 128 are ASCII characters, with all digits normalized to '0'.
OTHER_SYMBOL, PADDING, N_SYMBOLS = 128, 129, 130
IMPOSSIBLE_SCORE = -1e4

Span = tuple[str, int, int]


def encode_symbols(text: str) -> np.ndarray:
    symbols = np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), OTHER_SYMBOL
    ).astype(np.uint8)
    symbols[(symbols > ord("0")) & (symbols <= ord("9"))] = ord("0")
    return symbols


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF tagger. ``weights`` holds embedding (feature, symbol), gates (direction, gate, input), output (tag, state),
    bias (tag, 1) and transitions (from, to). Gate inputs are the previous hidden state, the embedding and a bias input of 1.
    """

    kinds: tuple[str, ...]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls,
        kinds: Sequence[str],
        rng: np.random.Generator,
        embedding_dim: int = 8,
        hidden_dim: int = 12,
    ):
        n_tags = 2 * len(kinds) + 1
        gates = rng.normal(0, 0.15, (2, 4 * hidden_dim, hidden_dim + embedding_dim + 1))
        gates[:, :hidden_dim, -1] = np.linspace(0, 1.5, hidden_dim)
        weights = {
            "embedding": rng.normal(0, 0.3, (embedding_dim, N_SYMBOLS)),
            "gates": gates,
            "output": rng.normal(0, 0.2, (n_tags, 2 * hidden_dim)),
            "bias": np.zeros((n_tags, 1)),
            "transitions": np.zeros((n_tags, n_tags)),
        }
        return cls(
            tuple(kinds),
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    def tags_of(self, spans: Sequence[Span], length: int) -> np.ndarray:
        """Convert spans to BIO tags. Spans may extend beyond the text; if two overlap, only the first is used."""
        tags = np.zeros(length, dtype=np.uint8)
        prev_end = -np.inf
        for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= prev_end and end > 0 and start < length:
                tags[max(start, 0) : end], prev_end = (
                    2 * self.kinds.index(kind) + 2,
                    end,
                )
                tags[max(start, 0)] -= start >= 0
        return tags

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute per-tag emission scores for ``symbols`` of shape (position, window)."""
        return self.weights["output"] @ self._states(symbols) + self.weights["bias"]

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the best tags (position, window) by Viterbi decoding. Scores are relative to the all-outside path."""
        transitions = self._transitions()
        transitions = transitions - transitions[0, 0]
        scores = emissions - emissions[:, :1]
        for step in range(1, len(scores)):
            scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
                axis=0
            )
        tags = np.zeros((len(scores), scores.shape[2]), dtype=np.uint8)
        if len(tagged_windows := np.flatnonzero(scores[-1].max(axis=0) > 0)):
            scores = scores[:, :, tagged_windows]
            next_transition = 0
            for step in reversed(range(len(scores))):
                tags[step, tagged_windows] = best_tags = (
                    scores[step] + next_transition
                ).argmax(axis=0)
                next_transition = transitions[:, best_tags]
        return tags

    def fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        batch_size: int = 32,
        learning_rate: float = 0.03,
    ) -> None:
        """Train for one epoch with Adam on inputs of shape (position, window), decaying the learning rate linearly to zero."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, offset in enumerate(range(0, symbols.shape[1], batch_size), start=1):
            _, gradients = self.loss_and_gradients(
                symbols[:, offset : offset + batch_size],
                tags[:, offset : offset + batch_size],
            )
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            step_size = (
                learning_rate
                * (1 - offset / symbols.shape[1])
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                clipped = gradient / max(1, grad_norm)
                exp_avg[name] += 0.1 * (clipped - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (clipped**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean negative log-likelihood of ``tags`` per window and its gradient for each weight array."""
        cache = []
        states = self._states(symbols, cache)
        emissions = self.weights["output"] @ states + self.weights["bias"]
        loss, grad_emissions, grad_transitions = _crf_loss(
            emissions, self._transitions(), tags
        )
        grad_gates, grad_embedded = self._backpropagate(
            self.weights["output"].T @ grad_emissions, cache
        )
        grad_symbols = [
            np.bincount(symbols.ravel(), feature.ravel(), N_SYMBOLS)
            for feature in grad_embedded.swapaxes(0, 1)
        ]
        gradients = {
            "embedding": np.stack(grad_symbols),
            "gates": grad_gates,
            "output": np.tensordot(grad_emissions, states, ((0, 2), (0, 2))),
            "bias": grad_emissions.sum(axis=(0, 2))[:, None],
            "transitions": grad_transitions,
        }
        return loss / tags.shape[1], {
            name: gradient / tags.shape[1] for name, gradient in gradients.items()
        }

    def _transitions(self) -> np.ndarray:
        """Return transition scores masked so that an inside tag can only follow a tag of the same kind."""
        tags = np.arange(len(self.weights["transitions"]))
        is_allowed = (
            (tags % 2 == 1) | (tags == 0) | ((tags[:, None] + 1) // 2 == tags // 2)
        )
        return np.where(is_allowed, self.weights["transitions"], IMPOSSIBLE_SCORE)

    def _states(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute hidden states in both directions at once. The sigmoid is (tanh + 1) / 2, so one call covers all four gates."""
        weights, (length, n_windows) = self.weights["gates"], symbols.shape
        hidden_dim = weights.shape[1] // 4
        embedded = self.weights["embedding"].take(symbols, axis=1)
        inputs = np.ones((2, weights.shape[2], n_windows), weights.dtype)
        inputs[:, :hidden_dim] = cell = np.zeros(
            (2, hidden_dim, n_windows), weights.dtype
        )
        states = np.empty((length, 2 * hidden_dim, n_windows), weights.dtype)
        for step in range(length):
            inputs[0, hidden_dim:-1], inputs[1, hidden_dim:-1] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            gates = (weights @ inputs).reshape(2, 4, hidden_dim, n_windows)
            np.tanh(gates, out=gates)
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            forget_gate, input_gate, output_gate, candidate = gates.swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, cell_tanh))
            states[step, :hidden_dim], states[~step, hidden_dim:] = np.multiply(
                output_gate, cell_tanh, out=inputs[:, :hidden_dim]
            )
        return states

    def _backpropagate(
        self, grad_states: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients for the gate weights and the embedded symbols."""
        inputs, gates, prev_cell, cell_tanh = map(np.stack, zip(*cache, strict=True))
        forget_gate, input_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        length, _, hidden_dim, n_windows = forget_gate.shape
        grad_states = np.stack(
            [grad_states[:, :hidden_dim], grad_states[::-1, hidden_dim:]], axis=1
        )
        grad_gates = np.stack(
            [prev_cell, candidate, cell_tanh, input_gate * (1 - candidate**2)], axis=2
        )
        grad_gates[:, :, :3] *= 2 * gates[:, :, :3] * (1 - gates[:, :, :3])
        dstate_dcell = output_gate * (1 - cell_tanh**2)
        weights_transposed = self.weights["gates"].swapaxes(1, 2)
        grad_inputs = np.zeros((length + 1, *inputs.shape[1:]), inputs.dtype)
        grad_cell = 0
        for step in reversed(range(length)):
            grad_hidden = grad_states[step] + grad_inputs[step + 1, :, :hidden_dim]
            grad_cell = grad_cell + grad_hidden * dstate_dcell[step]
            grad_gates[step] *= np.stack(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
            )
            grad_inputs[step] = weights_transposed @ grad_gates[step].reshape(
                2, -1, n_windows
            )
            grad_cell = grad_cell * forget_gate[step]
        grad_weights = (
            grad_gates.reshape(length, 2, -1, n_windows) @ inputs.swapaxes(2, 3)
        ).sum(axis=0)
        grad_embedded = grad_inputs[:-1, :, hidden_dim:-1]
        return grad_weights, grad_embedded[:, 0] + grad_embedded[::-1, 1]


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients (expected minus observed counts) with the scaled forward-backward algorithm."""
    max_scores = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scales = np.empty(max_scores.shape)
    for step in range(len(exp_emissions)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(axis=0)
        forward[step] /= scales[step]
    exp_emissions /= scales
    for step in reversed(range(1, len(exp_emissions))):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = np.tensordot(observed[:-1], observed[1:], ((0, 2), (0, 2)))
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], ((0, 2), (0, 2))
    )
    loss = (
        (np.log(scales) + max_scores).sum()
        - (observed * emissions).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        loss,
        (forward * backward - observed).astype(emissions.dtype),
        expected_transitions - observed_transitions,
    )
