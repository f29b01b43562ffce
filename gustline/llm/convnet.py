"""A convolutional text classifier (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014), implemented in numpy.

A word's vector is the sum of three rows of a hashed embedding table: two for the word, so a single
hash collision does not conflate it with another, and one for its prefix, which its other forms
share. Filters of several widths are convolved over the vectors and max-pooled to give the score.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_bounds,
    hash_values,
    mix,
)

_CHUNK_WORDS = 2**14

# Prior odds that an embedding row is associated with the label.
_INFORMATIVE_PRIOR_ODDS = 1e-3


@dataclass(frozen=True)
class ConvnetSettings:
    """Network architecture and training hyperparameters."""

    n_buckets: int = 2**19
    stem_bytes: int = 5
    n_dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    initial_spread: float = 0.1
    n_steps: int = 1000
    texts_per_step: int = 32
    learning_rate: float = 0.2
    embedding_rate: float = 0.05
    # Probability of representing a word by its prefix only, which simulates unseen word forms.
    word_dropout: float = 0.05
    # Document frequency at which an embedding row trains at half the full learning rate.
    rare_below: float = 200.0
    seed: int = 0


def hash_words(
    texts: pa.Array, settings: ConvnetSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three embedding row indices of each word and the word offsets between texts."""
    words = TokenizedTexts.split(texts, NOT_ALPHANUMERIC, lower=True)
    word_hashes = hash_values(words.distinct)
    stems = pc.binary_slice(words.distinct, 0, settings.stem_bytes).dictionary_encode()
    stem_hashes = hash_values(stems.dictionary)[stems.indices.to_numpy()]
    rows = (
        np.stack(
            [mix(word_hashes, 1), mix(word_hashes, 2), mix(stem_hashes, 3)], axis=1
        )
        % settings.n_buckets
    )
    return rows.astype(np.int32).take(words.codes, axis=0), words.bounds


def _compute_label_evidence(doc_freqs: np.ndarray, base_rate: float) -> np.ndarray:
    """Score each embedding row's evidence for label 1 from its document frequency per label.

    Max pooling trains only the strongest window of a text, which is rarely an informative one
    under random initialisation. The first dimension is therefore initialised to this score: the
    row's log lift times the probability that the lift is not due to chance.
    """
    negatives, positives = doc_freqs
    total = negatives + positives
    rate = (positives + base_rate) / (total + 1)
    log_lift = np.log(rate / base_rate)
    log_likelihood_ratio = positives * log_lift + negatives * np.log(
        (1 - rate) / (1 - base_rate)
    )
    log_odds = (
        log_likelihood_ratio - np.log1p(total) / 2 + np.log(_INFORMATIVE_PRIOR_ODDS)
    )
    return np.maximum(log_lift, 0) * _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class Convnet:
    """Convolutional text classifier. Embedding row ``n_buckets`` is the all-zero padding vector."""

    def __init__(self, settings: ConvnetSettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        shape = (settings.n_buckets + 1, settings.n_dimensions)
        self.embeddings = settings.initial_spread * rng.standard_normal(
            shape, np.float32
        )
        self.embeddings[-1] = 0
        # All filters are stored at the maximum width; the mask zeroes the rest of narrower ones.
        self._reach = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self._mask = (np.arange(self._reach)[:, None, None] < widths).astype(np.float32)
        shape = (self._reach, settings.n_dimensions, len(widths))
        self.filters = 0.1 * rng.standard_normal(shape, np.float32)
        self.filters[:, 0] += 1 / widths
        self.filters *= self._mask
        self.output = (1 / widths / len(widths)).astype(np.float32)
        self.bias = np.full(1, -3.0, np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        padded, starts = self._padded(*hash_words(texts, self.settings))
        pooled = np.zeros((len(texts), len(self.output)), np.float32)
        for offset in range(0, starts[-1], _CHUNK_WORDS):
            vectors = self._vectors(
                padded[offset : offset + _CHUNK_WORDS + self._reach - 1]
            )
            responses = self._responses(vectors)
            first, last = np.searchsorted(
                starts, [offset, offset + len(responses) - 1], "right"
            )
            segment_starts = np.maximum(starts[first - 1 : last] - offset, 0)
            chunk_pooled = pooled[first - 1 : last]
            np.maximum(
                chunk_pooled,
                np.maximum.reduceat(responses, segment_starts),
                out=chunk_pooled,
            )
        return self._probabilities(pooled)

    def fit(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        odds: float,
    ) -> None:
        """Train on weighted texts of hashed words by minimising cross-entropy with AdaGrad.

        Sampling is class-balanced, and the bias is then corrected to the true ``odds`` of label 1.
        If only one label is present, all texts score near it; with no data, they score near 0.
        """
        settings = self.settings
        if labels.all() or not labels.any():
            self.bias[:] = 6.0 if labels.any() else -6.0
            return
        doc_freqs = np.zeros((2, len(self.embeddings)))
        for rows, label, weight in zip(texts, labels, weights):
            doc_freqs[label, rows] += weight
        # Shrink the initial values and learning rates of rare rows to prevent overfitting.
        support = doc_freqs.sum(axis=0, keepdims=True).T
        row_scale = (support / (support + settings.rare_below)).astype(np.float32)
        self.embeddings *= row_scale
        self.embeddings[:, 0] = _compute_label_evidence(
            doc_freqs, np.average(labels, weights=weights)
        )
        sample_probs = weights / np.bincount(labels, weights)[labels] / 2
        rng = np.random.default_rng(settings.seed)
        dense_params = (self.filters, self.output, self.bias)
        accumulators = [np.full_like(param, 1e-3) for param in dense_params]
        for _ in range(settings.n_steps):
            batch_indices = rng.choice(
                len(texts), settings.texts_per_step, p=sample_probs
            )
            rows = np.concatenate([texts[i] for i in batch_indices])
            rows[rng.random(len(rows)) < settings.word_dropout, :2] = settings.n_buckets
            bounds = sizes_to_bounds([len(texts[i]) for i in batch_indices])
            dense_grads, pooled_rows, grad_vectors = self.gradients(
                rows, bounds, labels[batch_indices]
            )
            for param, grad, accumulator in zip(
                dense_params, dense_grads, accumulators
            ):
                accumulator += grad**2
                param -= settings.learning_rate * grad / np.sqrt(accumulator)
            step_size = (
                settings.embedding_rate
                * settings.texts_per_step
                * row_scale[pooled_rows]
            )
            np.subtract.at(
                self.embeddings, pooled_rows, step_size * grad_vectors[..., None, :]
            )
        self.bias += np.log(odds)

    def gradients(
        self, rows: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        """Backpropagate the loss for one batch.

        Returns the gradients of the filters, output weights and bias; the embedding rows of the
        words selected by max pooling; and the gradients of those words' vectors.
        """
        padded, starts = self._padded(rows, bounds)
        vectors = self._vectors(padded)
        responses = self._responses(vectors)
        max_indices = np.stack(
            [a + responses[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])]
        )
        pooled = np.maximum(np.take_along_axis(responses, max_indices, axis=0), 0)
        error = ((self._probabilities(pooled) - labels) / len(labels)).astype(
            np.float32
        )
        grad_pooled = error[:, None] * self.output * (pooled > 0)
        windows = max_indices[:, :, None] + np.arange(self._reach)
        grad_filters = (
            np.einsum("tf,tfwd->wdf", grad_pooled, vectors[windows]) * self._mask
        )
        grad_vectors = np.einsum("tf,wdf->tfwd", grad_pooled, self.filters)
        return (
            (grad_filters, error @ pooled, error.sum(keepdims=True)),
            padded[windows],
            grad_vectors,
        )

    def _padded(
        self, rows: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with padding around each text, and the offset of each text's windows."""
        pad_width = max(self._reach - 1, 1)
        starts = bounds + pad_width * np.arange(len(bounds))
        padded = np.full(
            (starts[-1] + self._reach - 1, 3), self.settings.n_buckets, np.int32
        )
        shifts = np.repeat(pad_width * np.arange(1, len(bounds)), np.diff(bounds))
        padded[np.arange(len(rows)) + shifts] = rows
        return padded, starts

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        n_windows = len(vectors) - self._reach + 1
        return sum(
            vectors[i : i + n_windows] @ weights
            for i, weights in enumerate(self.filters)
        )

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(pooled.astype(np.float64) @ self.output + self.bias)
