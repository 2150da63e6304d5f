"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Tokens are case-sensitive runs of either alphanumerics or punctuation, so the features capture
all-caps text and symbol sequences. Each feature value is the square root of its relative frequency
among the document's n-grams, so vectors have the same L2 norm regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commonpot.llm.arrays import hash64, run_offsets, run_start_mask
from commonpot.llm.frames import texts
from commonpot.llm.training import (
    SamplingConfig,
    sigmoid,
    run_parameter_mixing_pass,
    sharded_examples,
)
from commonpot.llm.words import (
    WORD_AND_PUNCTUATION_CLASSES,
    Words,
    hash_ngrams,
    iter_text_blocks,
)


@dataclass(frozen=True)
class QualityConfig:
    """Feature hashing and training hyperparameters.

    Attributes:
        bucket_bits, longest_gram: N-grams of up to `longest_gram` tokens are hashed into
            2^`bucket_bits` buckets.
        alpha, beta: A weight's learning rate is alpha / (beta + the norm of its past gradients).
        l1, l2: Regularisation strengths. L1 keeps most weights at exactly 0.
        epochs, passes: Epochs per shard in each pass, and the number of parameter mixing passes.
    """

    bucket_bits: int = 19
    longest_gram: int = 2
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 3
    passes: int = 2
    sample: SamplingConfig = SamplingConfig()


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: QualityConfig

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each input row's `doc_id` and `score`, the predicted probability of label 1.

        Texts with no tokens, including nulls, are scored using only the intercept.
        """
        settings = self.settings
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                buckets, values, offsets = extract_sparse_features(
                    block["text"], settings
                )
                logits = np.add.reduceat(
                    broadcast_weights.value[buckets] * values, offsets[:-1]
                )
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "score": sigmoid(logits)}
                )

        return texts(docs).mapInArrow(score_blocks, "doc_id long, score double")


def train(
    docs: DataFrame, labels: DataFrame, settings: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train on the texts from `sharded_examples`. With no examples, every document scores 0.5."""
    state = np.zeros(2 * (2**settings.bucket_bits + 1), np.float32)
    with sharded_examples(docs, labels, settings.sample) as shards:
        for _ in range(settings.passes):
            state = run_parameter_mixing_pass(
                shards, partial(follow_the_leader, settings=settings), state
            )
    return QualityModel(_solve_ftrl_weights(*state.reshape(2, -1), settings), settings)


def extract_sparse_features(
    column: pa.Array, settings: QualityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR form: bucket indices, values and per-text offsets."""
    words = Words.of(column, WORD_AND_PUNCTUATION_CLASSES, keep_case=True)
    tokens = words.hashes()
    # Replace any token that repeats the previous one with a single shared placeholder.
    tokens[~(run_start_mask(tokens) | run_start_mask(words.owners()))] = 1
    row_prefixes = np.arange(len(column) + 1) << 32
    intercept_idx = 2**settings.bucket_bits
    keys = [row_prefixes[:-1] | intercept_idx]
    ngram_counts = np.zeros(len(column), np.int64)
    for n in range(1, settings.longest_gram + 1):
        hashes, offsets = hash_ngrams(tokens, words.bounds, n)
        buckets = (hash64(hashes) >> (64 - settings.bucket_bits)).view(np.int64)
        keys.append(np.repeat(row_prefixes[:-1], np.diff(offsets)) | buckets)
        ngram_counts += np.diff(offsets)
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    keys = keys[key_offsets[:-1]]
    offsets = np.searchsorted(keys, row_prefixes)
    values = np.sqrt(
        np.diff(key_offsets) / np.repeat(np.maximum(ngram_counts, 1), np.diff(offsets))
    )
    values[offsets[1:] - 1] = 1
    return keys & 0xFFFFFFFF, values, offsets


def follow_the_leader(
    column: pa.Array, labels: np.ndarray, state: np.ndarray, settings: QualityConfig
) -> np.ndarray:
    """Apply per-example FTRL updates to each weight's adjusted gradient sum and gradient norm."""
    examples = []
    for block in iter_text_blocks([pa.record_batch({"text": column})]):
        buckets, values, offsets = extract_sparse_features(block["text"], settings)
        examples += [
            (buckets[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    grad_sums, grad_norms = state = state.reshape(2, -1).astype(np.float64)
    for _ in range(settings.epochs):
        for (buckets, values), label in zip(examples, labels):
            prev_sums = grad_sums[buckets]
            prev_norms = grad_norms[buckets]
            weights = _solve_ftrl_weights(prev_sums, prev_norms, settings)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            grad_norms[buckets] = new_norms = np.sqrt(prev_norms**2 + gradient**2)
            grad_sums[buckets] = (
                prev_sums
                + gradient
                - (new_norms - prev_norms) / settings.alpha * weights
            )
    return state.reshape(-1)


def _solve_ftrl_weights(
    grad_sums: np.ndarray, grad_norms: np.ndarray, settings: QualityConfig
) -> np.ndarray:
    """Solve for the weights that minimise the regularised cumulative loss."""
    soft_thresholded = np.clip(grad_sums, -settings.l1, settings.l1) - grad_sums
    return soft_thresholded / (
        (settings.beta + grad_norms) / settings.alpha + settings.l2
    )
