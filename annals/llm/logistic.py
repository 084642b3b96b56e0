"""Calibrated logistic regression on hashed word and character n-grams."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from annals.llm.arrays import (
    from_string_array,
    hash_spans,
    hash_windows,
    owners,
    run_start_mask,
)
from annals.llm.words import ALPHANUMERIC, Words

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 3)
# Word prefixes of these byte lengths approximate stems, so inflected forms share features.
STEM_LENGTHS = (4, 5, 6)
# Word and character features each get a separate hash space of this many bits.
HASH_BITS = 20
BUCKETS = 2 << HASH_BITS

# Number of buckets selected for each fit, ranked by correlation with the label.
FITTED_BUCKETS = 1024
NUM_FOLDS = 4
NUM_ITERATIONS = 300
# Regularization strengths, relative to the summed loss.
L1, L2 = 0.5, 0.02

# The odd number nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix with ``size`` rows, one per text."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract hashed n-gram features from ``texts``.

        Word n-grams are binary, so a few words can carry signal even in a long text. Character
        n-grams use the square root of their relative frequency, so stray symbols have little effect.
        """
        words = Words(texts, ALPHANUMERIC, lower=True)
        key_dtype = np.promote_types(
            np.min_scalar_type(len(texts) * BUCKETS), np.uint32
        )
        offsets = np.arange(len(texts), dtype=key_dtype) * BUCKETS
        hashes = words.hashes()
        keys = []
        for size in WORD_NGRAM_SIZES:
            _, ngrams, bounds = hash_windows(hashes, words.bounds, size)
            keys.append(
                offsets[owners(bounds)] + (ngrams >> (64 - HASH_BITS)).astype(key_dtype)
            )
        for size in STEM_LENGTHS:
            ends = np.minimum(words.starts + size, words.ends)
            stems = hash_spans(words.data, words.starts, ends, seed=size) >> (
                64 - HASH_BITS
            )
            keys.append(offsets[owners(words.bounds)] + stems.astype(key_dtype))

        characters, bounds = from_string_array(texts)
        base_keys = np.repeat(offsets + BUCKETS // 2, np.diff(bounds))
        ngrams = (characters + 1) * _HASH_MULTIPLIER
        for size in range(2, max(CHAR_NGRAM_SIZES) + 1):
            ngrams = (
                (ngrams ^ (ngrams >> 15))[:-1] + characters[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in CHAR_NGRAM_SIZES:
                same_text = base_keys[: len(ngrams)] == base_keys[size - 1 :]
                keys.append(
                    (base_keys[size - 1 :] + (ngrams >> (32 - HASH_BITS)))[same_text]
                )

        keys = np.sort(np.concatenate(keys))
        starts = np.flatnonzero(run_start_mask(keys))
        rows = (keys[starts] >> (HASH_BITS + 1)).astype(np.int32)
        buckets = (keys[starts] & (BUCKETS - 1)).astype(np.int32)
        frequencies = np.diff(starts, append=len(keys)) / np.diff(bounds)[rows]
        values = np.where(
            buckets < BUCKETS // 2, 1, 4 * np.sqrt(frequencies, dtype=np.float32)
        )
        return cls(len(texts), rows, buckets, values)

    @classmethod
    def stacked(cls, parts: list["Features"]) -> "Features":
        row_offsets = np.cumsum([0, *(part.size for part in parts)]).tolist()
        return cls(
            row_offsets[-1],
            np.concatenate(
                [part.rows + offset for part, offset in zip(parts, row_offsets)]
            ),
            np.concatenate([part.buckets for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        totals = np.zeros(BUCKETS, np.float32)
        weighted = self.values**power * row_weights.astype(np.float32)[self.rows]
        np.add.at(totals, self.buckets, weighted)
        return totals

    def dense(self, buckets: np.ndarray) -> np.ndarray:
        """Return a dense matrix of the columns in ``buckets``, which must be sorted ascending."""
        is_selected = np.zeros(BUCKETS, bool)
        is_selected[buckets] = True
        indices = np.flatnonzero(is_selected[self.buckets])
        matrix = np.zeros((self.size, len(buckets)), np.float32)
        matrix[self.rows[indices], np.searchsorted(buckets, self.buckets[indices])] = (
            self.values[indices]
        )
        return matrix


@dataclass(frozen=True)
class Classifier:
    """A sparse logistic regression model with calibration applied to its weights and bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, features: Features) -> np.ndarray:
        terms = self._weight_of[features.buckets] * features.values
        return sigmoid(np.bincount(features.rows, terms, features.size) + self.bias)

    @cached_property
    def _weight_of(self) -> np.ndarray:
        dense_weights = np.zeros(BUCKETS, np.float32)
        dense_weights[self.buckets] = self.weights
        return dense_weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_classifier(features: Features, labels: np.ndarray) -> Classifier:
    """Fit a calibrated classifier on rows labelled 0 or 1, ignoring NaN labels.

    Trains one model per cross-validation fold, averages them, and calibrates the result with Platt
    scaling on the out-of-fold margins. If either class has fewer than ``NUM_FOLDS`` rows, the
    classifier predicts the smoothed positive rate, or 0.5 if there are no labels.
    """
    labelled = np.flatnonzero(~np.isnan(labels))
    folds = np.full(len(labels), -1)
    folds[labelled[np.argsort(labels[labelled], kind="stable")]] = (
        np.arange(len(labelled)) % NUM_FOLDS
    )
    weights = np.zeros(BUCKETS)
    bias = 0.0
    margins = np.zeros(len(labels))
    if min(np.count_nonzero(labels == label) for label in (0, 1)) >= NUM_FOLDS:
        for fold in range(NUM_FOLDS):
            train_mask = (folds >= 0) & (folds != fold)
            buckets = _select_top_buckets(features, labels, train_mask)
            matrix = features.dense(buckets)
            fold_weights, intercept = _fit_elastic_net(
                matrix[train_mask], labels[train_mask].astype(np.float32)
            )
            margins[folds == fold] = matrix[folds == fold] @ fold_weights + intercept
            weights[buckets] += fold_weights / NUM_FOLDS
            bias += intercept / NUM_FOLDS
    slope, shift = _fit_platt_scaling(margins[labelled], labels[labelled])
    buckets = np.flatnonzero(weights)
    return Classifier(buckets, slope * weights[buckets], float(slope * bias + shift))


def _select_top_buckets(
    features: Features, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Select the buckets most correlated with the label on the training rows."""
    covariance = features.column_sums(
        np.where(train_mask, labels - labels[train_mask].mean(), 0)
    )
    variance = (
        features.column_sums(train_mask, 2)
        - features.column_sums(train_mask) ** 2 / train_mask.sum()
    )
    candidates = np.flatnonzero(covariance)
    scores = np.abs(covariance[candidates]) / np.sqrt(
        np.maximum(variance[candidates], 0) + 1
    )
    return np.sort(candidates[np.argsort(-scores, kind="stable")[:FITTED_BUCKETS]])


def _fit_elastic_net(
    matrix: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit elastic-net logistic regression using accelerated proximal gradient descent (FISTA)."""
    means = matrix.mean(axis=0)
    centred = np.column_stack([matrix - means, np.ones(len(matrix), np.float32)])
    step_size = 1 / (np.linalg.eigvalsh(centred.T @ centred)[-1] / 4 + L2)
    penalty_mask = np.append(np.ones_like(means), np.float32(0))
    weights = lookahead = np.zeros_like(penalty_mask)
    for iteration in range(NUM_ITERATIONS):
        gradient = (
            sigmoid(centred @ lookahead) - labels
        ) @ centred + L2 * penalty_mask * lookahead
        updated = lookahead - step_size * gradient
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * L1 * penalty_mask, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights[:-1], float(weights[-1] - weights[:-1] @ means)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of the calibration sigmoid to Laplace-smoothed labels."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inverse_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    params = np.zeros(2)
    for _ in range(10 * NUM_ITERATIONS):
        params -= inverse_hessian_bound @ (
            (sigmoid(design @ params) - targets) @ design
        )
    return params
