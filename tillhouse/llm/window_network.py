"""A small NumPy network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a
two-level hierarchical softmax, over classes and then over the tokens within a class, so each token
needs only 2 * sqrt(vocabulary size) logits and its probability is still exactly normalised.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

# Each batch has up to _STRIPS spans of _STRIP_TOKENS consecutive tokens.
_STRIPS = 64
_STRIP_TOKENS = 64


class Layers(NamedTuple):
    """Views into a flat weight vector. Each dense layer's last input is a constant 1 for bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation, with targets sorted by class.

    ``odds`` divided by ``totals`` gives the softmax probabilities at both levels; ``own`` holds
    the targets' flat indices into ``odds``.
    """

    places: np.ndarray
    context: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    by_class: list[tuple[int, slice]]
    own: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    log_chances: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: ``reach`` context tokens per side, vocabulary size ``radix ** 2``."""

    reach: int = 2
    radix: int = 32
    embedding_size: int = 8
    hidden_size: int = 15

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, which is also the padding token id."""
        return self.radix**2

    def layers(self, weights: np.ndarray) -> Layers:
        offsets = lengths_to_offsets([math.prod(shape) for shape in self._shapes()])
        parts = np.split(weights, offsets[1:-1])
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial_weights(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the unigram distribution regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.5, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        counts = token_counts.reshape(self.radix, self.radix) + 1e-3
        layers.classes[:, -1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, :, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return weights

    def log_chances(
        self, weights: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each token's log-probability given its context, for texts of the given lengths."""
        padded, positions = self._padded(tokens, lengths)
        layers = self.layers(weights)
        log_probs = np.zeros(len(padded))
        for i in range(0, len(positions), _STRIPS * _STRIP_TOKENS):
            cache = self._forward(
                layers, padded, positions[i : i + _STRIPS * _STRIP_TOKENS]
            )
            log_probs[cache.places] = cache.log_chances
        return log_probs[positions]

    def trained(
        self,
        weights: np.ndarray,
        tokens: np.ndarray,
        lengths: np.ndarray,
        lr: float,
        seed: int,
    ) -> np.ndarray:
        """Return the weights after one epoch of Adam, masking each token once."""
        padded, positions = self._padded(tokens, lengths)
        weights, moment1, moment2 = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        for step, batch in enumerate(_shuffled_batches(positions, seed), start=1):
            gradient = self.gradient(weights, padded, batch)
            # The epsilon keeps the moments of unused weights from decaying into slow subnormals.
            gradient += 1e-12
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient * gradient - moment2)
            step_size = lr * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights -= step_size * moment1 / (np.sqrt(moment2) + 1e-5)
        return weights

    def gradient(
        self, weights: np.ndarray, padded: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of tokens at ``positions``."""
        gradient = np.zeros_like(weights)
        layers = self.layers(weights)
        grads = self.layers(gradient)
        cache = self._forward(layers, padded, positions)
        grad_logits = np.multiply(
            cache.odds, (1 / cache.totals)[:, None], out=cache.odds
        )
        grad_logits.put(cache.own, grad_logits.take(cache.own) - 1)

        np.matmul(grad_logits[0], cache.hidden, out=grads.classes)
        grad_hidden = grad_logits[0].T @ layers.classes
        for class_id, rows in cache.by_class:
            np.matmul(
                grad_logits[1, :, rows], cache.hidden[rows], out=grads.members[class_id]
            )
            grad_hidden[rows] += grad_logits[1, :, rows].T @ layers.members[class_id]
        grad_hidden *= cache.hidden > 0
        grad_hidden[:, -1] = 0
        np.matmul(cache.inputs.T, grad_hidden, out=grads.hidden[:-1])
        grads.hidden[-1] = np.ones(len(positions), np.float32) @ grad_hidden

        grad_inputs = (grad_hidden @ layers.hidden[:-1].T).reshape(
            -1, self.embedding_size
        )
        for column, values in zip(grads.embeddings.T, grad_inputs.T):
            column[:] = np.bincount(cache.context.ravel(), values, self.n_tokens + 1)
        return gradient / len(positions)

    def _forward(
        self, layers: Layers, padded: np.ndarray, positions: np.ndarray
    ) -> _ForwardCache:
        positions = positions[np.argsort(padded[positions], kind="stable")]
        targets = padded.take(positions).astype(np.intp)
        classes = targets // self.radix
        bounds = classes.searchsorted(np.arange(self.radix + 1)).tolist()
        by_class = [
            (i, slice(*span))
            for i, span in enumerate(pairwise(bounds))
            if span[0] < span[1]
        ]

        offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        context = np.stack(
            [padded.take(positions + offset) for offset in offsets],
            axis=1,
            dtype=np.intp,
        )
        inputs = layers.embeddings.take(context, axis=0).reshape(len(positions), -1)
        hidden = np.maximum(inputs @ layers.hidden[:-1] + layers.hidden[-1], 0)
        hidden[:, -1] = 1

        logits = np.empty((2, self.radix, len(positions)), hidden.dtype)
        np.matmul(layers.classes, hidden.T, out=logits[0])
        for class_id, rows in by_class:
            np.matmul(layers.members[class_id], hidden[rows].T, out=logits[1, :, rows])
        logits -= logits.max(axis=1, keepdims=True)
        target_rows = np.stack([classes, self.radix + targets - classes * self.radix])
        target_idx = target_rows * len(positions) + np.arange(len(positions))
        target_logits = logits.take(target_idx)
        exp_logits = np.exp(logits, out=logits)
        sum_exp = exp_logits.sum(axis=1)
        log_probs = (target_logits - np.log(sum_exp)).sum(axis=0)
        return _ForwardCache(
            positions,
            context,
            inputs,
            hidden,
            by_class,
            target_idx,
            exp_logits,
            sum_exp,
            log_probs,
        )

    def _padded(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text on both sides and return the flat array and the token positions in it."""
        starts = lengths_to_offsets(lengths + self.reach) + self.reach
        padded = np.full(starts[-1], self.n_tokens, np.uint16)
        positions = concat_ranges(starts[:-1], lengths)
        padded[positions] = tokens
        return padded, positions

    def _shapes(self) -> list[tuple[int, ...]]:
        n_inputs = 2 * self.reach * self.embedding_size + 1
        n_hidden = self.hidden_size + 1
        return [
            (self.n_tokens + 1, self.embedding_size),
            (n_inputs, n_hidden),
            (self.radix, n_hidden),
            (self.radix, self.radix, n_hidden),
        ]


def _shuffled_batches(positions: np.ndarray, seed: int) -> Iterator[np.ndarray]:
    starts = np.random.default_rng(seed).permutation(
        np.arange(0, len(positions), _STRIP_TOKENS)
    )
    for i in range(0, len(starts), _STRIPS):
        indices = (starts[i : i + _STRIPS, None] + np.arange(_STRIP_TOKENS)).ravel()
        yield positions[indices[indices < len(positions)]]
