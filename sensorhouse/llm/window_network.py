"""A small neural network that predicts a masked token's cell from its left and right context.

The output is a hierarchical softmax (Morin and Bengio, 2005) with cells as leaves, so only the
softmaxes on the path to the target cell are computed. Cells with the same parent form a class.
"""

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np


class NetworkConfig(NamedTuple):
    """Network dimensions. ``branching`` is the branching factor at each level of the softmax tree."""

    n_symbols: int
    branching: tuple[int, ...]
    radius: int = 2
    embedding: int = 8
    hidden: int = 32

    def layers(self) -> list[tuple[int, ...]]:
        """Return the shapes of the embeddings, hidden weights, hidden biases and per-level output weights (bias last)."""
        return [
            (self.n_symbols, self.embedding),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.hidden, 1),
            *(
                (math.prod(self.branching[:level]), n, self.hidden + 1)
                for level, n in enumerate(self.branching)
            ),
        ]

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into one reshaped view per layer."""
        parts = np.split(
            values, np.cumsum([math.prod(shape) for shape in self.layers()])[:-1]
        )
        return [
            part.reshape(shape)
            for part, shape in zip(parts, self.layers(), strict=True)
        ]

    def initial_weights(self, cell_totals: np.ndarray, seed: int) -> np.ndarray:
        """Initialize the lower layers randomly, output weights to zero, and output biases to the cells' log priors."""
        size = sum(map(math.prod, self.layers()))
        weights = (
            np.random.default_rng(seed).normal(scale=0.2, size=size).astype(np.float32)
        )
        for output in self.split(weights)[3:]:
            totals = cell_totals.reshape(*output.shape[:2], -1).sum(axis=2)
            output[:], output[..., -1] = 0, np.log(
                totals / totals.sum(axis=1, keepdims=True)
            )
        return weights


class Batch(NamedTuple):
    """Examples sorted by class, with the sort ``order``, each class's slice, and flat indices of the target logits."""

    order: np.ndarray
    contexts: np.ndarray
    classes: list[tuple[int, slice]]
    answers: np.ndarray


class WindowNetwork:
    """A network over context rows of ``2 * radius`` symbols. Examples are columns internally, for faster NumPy sums."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        self._shape = config
        self._embeddings, self._hidden, self._hidden_bias, *self._outputs = (
            config.split(self.weights)
        )
        self._levels = [
            slice(*bounds)
            for bounds in pairwise(accumulate(config.branching, initial=0))
        ]
        self._squared_gradients = np.full_like(self.weights, 1e-6)

    def log_probabilities(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        batch = self._batch(contexts, cells)
        log_probs = np.empty(len(cells))
        *_, logits = self._forward(batch, self._paths())
        target_logits = logits.take(batch.answers).sum(axis=0)
        np.exp(logits, out=logits)
        log_probs[batch.order] = target_logits - np.log(
            math.prod(logits[level].sum(axis=0) for level in self._levels)
        )
        return log_probs

    def gradient(self, contexts: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as the weights."""
        config = self._shape
        batch = self._batch(contexts, cells)
        path_weights = self._paths()
        inputs, features, grad_logits = self._forward(batch, path_weights)
        np.exp(grad_logits, out=grad_logits)
        for level in self._levels:
            grad_logits[level] *= 1 / grad_logits[level].sum(axis=0)
        grad_logits.ravel()[batch.answers] -= 1

        grad_paths = np.zeros_like(path_weights)
        grad_hidden = np.empty_like(features[:-1])
        for class_id, examples in batch.classes:
            np.matmul(
                grad_logits[:, examples],
                features[:, examples].T,
                out=grad_paths[class_id],
            )
            np.matmul(
                path_weights[class_id, :, :-1].T,
                grad_logits[:, examples],
                out=grad_hidden[:, examples],
            )
        grad_hidden *= features[:-1] > 0
        grad_outputs = (
            grad_paths[:, level].reshape(len(output), -1, *output.shape[1:]).sum(axis=1)
            for level, output in zip(self._levels, self._outputs, strict=True)
        )
        # Group the weights by embedding dimension so that each dimension's input gradients form one row.
        weights_by_dim = self._hidden.reshape(
            config.hidden, -1, config.embedding
        ).T.reshape(-1, config.hidden)
        symbols = batch.contexts.T.ravel()
        grad_inputs = (weights_by_dim @ grad_hidden).reshape(config.embedding, -1)
        grad_embeddings = np.stack(
            [np.bincount(symbols, row, config.n_symbols) for row in grad_inputs], axis=1
        )
        layer_grads = (
            grad_embeddings,
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            *grad_outputs,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=np.float32
        ) / len(cells)

    def learn(
        self, contexts: np.ndarray, cells: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adagrad update."""
        gradient = self.gradient(contexts, cells)
        self._squared_gradients += gradient * gradient
        self.weights -= learning_rate * gradient / np.sqrt(self._squared_gradients)

    def _paths(self) -> np.ndarray:
        """Concatenate the output weights along each class's tree path, so one matrix product covers all levels."""
        n_classes = len(self._outputs[-1])
        return np.concatenate(
            [
                output.repeat(n_classes // len(output), axis=0)
                for output in self._outputs
            ],
            axis=1,
        )

    def _batch(self, contexts: np.ndarray, cells: np.ndarray) -> Batch:
        branching = self._shape.branching
        order = np.argsort(cells.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(
            cells[order], np.arange(0, math.prod(branching) + 1, branching[-1])
        ).tolist()
        classes = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(pairwise(bounds))
            if start < end
        ]
        target_rows = np.stack(np.unravel_index(cells[order], branching)) + [
            [level.start] for level in self._levels
        ]
        target_indices = target_rows * len(cells) + np.arange(len(cells))
        return Batch(
            order, contexts.take(order, axis=0).astype(np.intp), classes, target_indices
        )

    def _forward(
        self, batch: Batch, path_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self._embeddings.take(batch.contexts, axis=0).reshape(
            len(batch.order), -1
        )
        features = np.empty((self._shape.hidden + 1, len(inputs)), np.float32)
        hidden = np.matmul(self._hidden, inputs.T, out=features[:-1])
        hidden += self._hidden_bias
        np.maximum(hidden, 0, out=hidden)
        features[-1] = 1
        logits = np.empty((path_weights.shape[1], len(inputs)), np.float32)
        for class_id, examples in batch.classes:
            np.matmul(
                path_weights[class_id], features[:, examples], out=logits[:, examples]
            )
        for level in self._levels:
            logits[level] -= logits[level].max(axis=0)
        return inputs, features, logits
