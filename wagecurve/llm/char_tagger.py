"""A character-level bidirectional LSTM-CRF (Lample et al., 2016), in NumPy.

Gate activations are piecewise linear, which is much cheaper than tanh at corpus scale.
Arrays are time-major with the batch axis last, and both directions are computed together.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from wagecurve.llm.arrays import schedule_time_steps

# Characters that share an input symbol, keyed by that symbol. All non-ASCII characters are
# treated as lowercase letters, so the network is language-independent.
CHARACTER_CLASSES = {
    "0": string.digits,
    "a": "abcdef",
    "g": "ghijklmnopqrstuvwxyz\x7f",
    "A": string.ascii_uppercase,
    " ": "".join(map(chr, range(33))),
}
_CHARACTER_TO_SYMBOL = {
    char: symbol for symbol, chars in CHARACTER_CLASSES.items() for char in chars
}
_SYMBOL_LOOKUP = np.array(
    [ord(_CHARACTER_TO_SYMBOL.get(chr(i), chr(i))) for i in range(128)], dtype=np.uint8
)

_GRADIENT_CLIP_THRESHOLD = 5.0


def encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


class CharTagger(NamedTuple):
    """Model weights. ``gates`` maps [bias, embedding, previous hidden state] to the four gates."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    transition: np.ndarray

    @classmethod
    def initial(
        cls, tags: int, hidden_dim: int = 8, embed_dim: int = 7, seed: int = 0
    ) -> Self:
        normal = np.random.default_rng(seed).normal
        gates = normal(0, 0.1, (2, 4, hidden_dim, 1 + embed_dim + hidden_dim))
        gates[..., 0] = np.array([0.5, 0.7, 0.6, 0.0])[:, None]
        weights = (
            normal(0, 0.7, (embed_dim, len(_SYMBOL_LOOKUP))),
            gates.reshape(2, 4 * hidden_dim, -1),
            normal(0, 0.5, (2, tags, hidden_dim)),
            4 * np.eye(tags) - 4,
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float = 0.03,
    ) -> Self:
        """Return a copy trained for ``steps`` Adam updates to maximize the tag likelihood."""
        model = type(self)(*(weights.copy() for weights in self))
        moments1, moments2 = (
            [np.zeros_like(weights) for weights in self] for _ in range(2)
        )
        for step, batch in zip(range(1, steps + 1), batches):
            _, gradients = model.loss_and_gradients(*batch)
            norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients))
            step_size = lr * min(step / 20, 1, 2.5 * (1.02 - step / steps))
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weights, gradient, moment1, moment2 in zip(
                model, gradients, moments1, moments2
            ):
                gradient = gradient / max(1, norm / _GRADIENT_CLIP_THRESHOLD)
                moment1 += 0.1 * (gradient - moment1)
                moment2 += 0.01 * (gradient**2 - moment2)
                weights -= step_size * moment1 / (np.sqrt(moment2) + 1e-8)
        return model

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-character emission scores with shape (time, tag, batch)."""
        return self._tag_scores(self._recur(symbols)[0])

    def tags_anything(self, scores: np.ndarray) -> np.ndarray:
        """Return whether each sequence's best path scores higher than the all-zero tag path."""
        transition = self.transition[:, :, None] - self.transition[0, 0]
        best = scores[0] - scores[0, 0]
        for step_scores in scores[1:]:
            best = (best[:, None] + transition).max(axis=0) + (
                step_scores - step_scores[0]
            )
        return best.max(axis=0) > 0

    def best_tags(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences from scores with shape (position, tag)."""
        order, active_counts = schedule_time_steps(bounds)
        starts = bounds[order]
        best = scores.astype(np.float64)
        for step in range(1, len(active_counts)):
            pos = starts[: active_counts[step]] + step
            best[pos] += (best[pos - 1, :, None] + self.transition).max(axis=1)
        tags = best.argmax(axis=1)
        for step in range(len(active_counts) - 1, 0, -1):
            pos = starts[: active_counts[step]] + step
            tags[pos - 1] = (best[pos - 1] + self.transition.T[tags[pos]]).argmax(
                axis=1
            )
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Self]:
        """Return the mean negative log-likelihood of the tags and its gradient for each weight."""
        inputs, gates, cells = self._recur(symbols, remember=True)
        loss, d_scores, d_transition = _crf_loss(
            self._tag_scores(inputs), self.transition, tags
        )
        hidden_dim = self.output.shape[2]
        embed_dim = len(self.embedding)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_outputs = self.output.mT @ d_scores

        input_gate, forget_gate, output_gate, candidate = np.moveaxis(gates, 2, 0)
        d_gates = np.stack([candidate, cells[:-1], cells[1:], input_gate], axis=2)
        d_gates *= (gates < 1) & (
            gates > np.array([0, 0, 0, -1], gates.dtype)[:, None, None]
        )
        unsaturated = np.abs(cells[1:]) < 1
        d_inputs, d_cell = np.zeros_like(inputs), 0
        for step in reversed(range(len(symbols))):
            d_output = d_outputs[step] + d_inputs[step + 1, :, -hidden_dim:]
            d_cell = (d_cell + d_output * output_gate[step]) * unsaturated[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_output, d_cell], axis=1)
            np.matmul(
                self.gates.mT,
                d_gates[step].reshape(2, 4 * hidden_dim, -1),
                out=d_inputs[step],
            )
            d_cell *= forget_gate[step]

        d_embedded = d_inputs[:-1, :, 1 : 1 + embed_dim]
        d_embedded = np.moveaxis(d_embedded[:, 0] + d_embedded[::-1, 1], 1, 0)
        d_embedding = [
            np.bincount(symbols.flat, row.flat, len(_SYMBOL_LOOKUP))
            for row in d_embedded
        ]
        gradients = (
            np.array(d_embedding),
            (d_gates.reshape(len(symbols), 2, 4 * hidden_dim, -1) @ inputs[:-1].mT).sum(
                axis=0
            ),
            (d_scores @ inputs[1:, :, -hidden_dim:].mT).sum(axis=0),
            d_transition,
        )
        batch_size = symbols.shape[1]
        return loss / batch_size, type(self)(
            *(gradient / batch_size for gradient in gradients)
        )

    def _recur(
        self, symbols: np.ndarray, remember: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the LSTM and return its step inputs, gate activations and cell states.

        Each step's input includes the previous step's hidden state.
        """
        (seq_len, batch_size), hidden_dim, dtype = (
            symbols.shape,
            self.output.shape[2],
            self.gates.dtype,
        )
        inputs = np.empty((seq_len + 1, 2, self.gates.shape[2], batch_size), dtype)
        embedded = np.moveaxis(self.embedding.take(symbols, axis=1), 0, 1)
        inputs[:-1, 0, 1:-hidden_dim], inputs[:-1, 1, 1:-hidden_dim] = (
            embedded,
            embedded[::-1],
        )
        inputs[:, :, 0], inputs[0, :, -hidden_dim:] = 1, 0
        all_gates = np.empty(
            (seq_len if remember else 1, 2, 4, hidden_dim, batch_size), dtype
        )
        cells = np.zeros(
            (seq_len + 1 if remember else 1, 2, hidden_dim, batch_size), dtype
        )
        for step in range(seq_len):
            gates = all_gates[step * remember]
            cell = cells[(step + 1) * remember]
            np.matmul(self.gates, inputs[step], out=gates.reshape(2, -1, batch_size))
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            gates[:, 3].clip(-1, 1, out=gates[:, 3])
            np.multiply(cells[step * remember], gates[:, 1], out=cell)
            cell += gates[:, 0] * gates[:, 3]
            cell.clip(-1, 1, out=cell)
            np.multiply(cell, gates[:, 2], out=inputs[step + 1, :, -hidden_dim:])
        return inputs, all_gates, cells

    def _tag_scores(self, inputs: np.ndarray) -> np.ndarray:
        direction_scores = self.output @ inputs[1:, :, -self.output.shape[2] :]
        return direction_scores[:, 0] + direction_scores[::-1, 1]


def _crf_loss(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for the scores and transitions.

    The gradients are the expected minus the observed tag and transition counts.
    """
    weights = np.exp(scores.astype(np.float64))
    exp_transition = np.exp(transition.astype(np.float64))
    forward = weights.copy()
    backward = np.ones_like(weights)
    log_partition = 0.0
    for step in range(len(weights)):
        if step:
            forward[step] *= exp_transition.T @ forward[step - 1]
        scale = forward[step].sum(axis=0)
        forward[step] /= scale
        weights[step] /= scale
        log_partition += np.log(scale).sum()
    for step in range(len(weights) - 1, 0, -1):
        weights[step] *= backward[step]
        backward[step - 1] = exp_transition @ weights[step]

    observed = (tags[:, None] == np.arange(len(exp_transition))[:, None]).astype(
        np.float64
    )
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_transitions = (forward[:-1] @ weights[1:].mT).sum(axis=0) * exp_transition
    loss = (
        log_partition
        - np.sum(observed * scores)
        - np.sum(observed_transitions * transition)
    )
    d_scores = (forward * backward - observed).astype(scores.dtype)
    return loss, d_scores, expected_transitions - observed_transitions
