"""A multiple-instance classifier that learns sentence toxicity from document labels.

A document is a bag of sentences and is toxic if any of them is. Each sentence gets a logistic score
p from its hashed words and word prefixes; the document score is their noisy-or, 1 - prod(1 - p).
Training maximises the likelihood of the document labels (Viola, Platt and Zhang, 2005), so a toxic
label is attributed to the sentences that explain it best. Weights are non-negative, so benign words
never offset toxic ones and padding a text never lowers its score. The intercept is a leak term that
absorbs toxic training documents that no feature explains. Scoring excludes the leak, so length
alone never raises a score either.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    hash64,
    factorize,
    sorted_distinct,
)
from commonpot.llm.frames import Scratch, texts, drop_by_text
from commonpot.llm.training import (
    SamplingConfig,
    sigmoid,
    run_parameter_mixing_pass,
    sharded_examples,
)
from commonpot.llm.words import (
    ALPHANUMERIC_CLASSES,
    Words,
    build_char_class_table,
    hash_spans,
    iter_text_blocks,
    get_utf8_buffer,
)

THRESHOLD = 0.7

_SENTENCE_DELIMITERS = build_char_class_table(rb"[.!?\n]")
_STEM_BYTES = (4, 5)
_CONTEXT_DIVERSITY_THRESHOLD = 24
_SCORE_SCHEMA = (
    "doc_id long, score double, "
    "offending array<struct<sentence: long, text: string, score: double>>"
)


@dataclass(frozen=True)
class ToxicityConfig:
    """Feature extraction and training hyperparameters.

    Attributes:
        bucket_bits: Features are hashed into 2^bits buckets.
        steps, step_size: The number of projected Adam steps per shard, and the learning rate.
        min_evidence: The minimum log likelihood ratio of association with toxic documents for a
            feature to be selected for training.
        penalty: The weight w of a low-confidence feature adds penalty * log(1 + w) to the loss, so
            the feature has to explain more than one document.
    """

    bucket_bits: int = 22
    steps: int = 150
    step_size: float = 0.2
    min_evidence: float = 6.0
    penalty: float = 1.2
    sample: SamplingConfig = SamplingConfig()


@dataclass(frozen=True)
class Sentences:
    """The sentences of a batch of texts, split on `.`, `!`, `?` and newlines, and their features.

    Attributes:
        owners: The document index of each sentence.
        starts, ends: Each sentence's byte range, first word to last, in the concatenated texts.
        holders, buckets, contexts: For each feature occurrence, its sentence index, its hash
            bucket, and a six-bit hash of the preceding word.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    holders: np.ndarray
    buckets: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, bucket_bits: int) -> "Sentences":
        """Split texts into sentences and hash their features, skipping sentences with no words."""
        words = Words.of(column, ALPHANUMERIC_CLASSES)
        delimiter_positions = np.flatnonzero(
            np.frombuffer(words.content.translate(_SENTENCE_DELIMITERS), bool)
        )
        sentence_offsets = sorted_distinct(
            np.append(np.searchsorted(words.starts, delimiter_positions), words.bounds)
        )
        last_word_idx = sentence_offsets[1:] - 1
        word_idx = [np.arange(len(words.starts))]
        hashes = [words.hashes()]
        for length in _STEM_BYTES:
            eligible_idx = np.flatnonzero(words.lengths >= length)
            stem_hashes = hash_spans(
                words.content,
                words.starts[eligible_idx],
                np.full(len(eligible_idx), length),
            )
            word_idx.append(eligible_idx)
            hashes.append(hash64(stem_hashes))
        word_idx = np.concatenate(word_idx)
        return cls(
            np.searchsorted(words.bounds, sentence_offsets[:-1], side="right") - 1,
            words.starts[sentence_offsets[:-1]],
            words.starts[last_word_idx] + words.lengths[last_word_idx],
            np.repeat(
                np.arange(len(last_word_idx), dtype=np.int32), np.diff(sentence_offsets)
            )[word_idx],
            np.concatenate(
                [(values >> (64 - bucket_bits)).astype(np.int32) for values in hashes]
            ),
            (np.roll(hashes[0], 1) % 64).astype(np.int8)[word_idx],
        )

    def features(self, bucket_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, bucket) pairs for the buckets in `bucket_mask`."""
        is_selected = bucket_mask[self.buckets]
        return _distinct_pairs(self.holders[is_selected], self.buckets[is_selected])


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = sorted_distinct(left.astype(np.int64) << 32 | right)
    return pairs >> 32, pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: ToxicityConfig

    def score(self, docs_df: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Return each input row's `doc_id`, its `score` and its `offending` sentences.

        Offending sentences score at least `sentence_threshold`, and each has a zero-based index,
        `text` and `score`. If only the document as a whole reaches the threshold, its top-scoring
        sentence is returned, including ties. Null texts and texts without words score 0.
        """
        bucket_bits = self.settings.bucket_bits
        broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(self.weights)

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                yield _score_block(
                    block, broadcast_weights.value, bucket_bits, sentence_threshold
                )

        return texts(docs_df).mapInArrow(score_blocks, _SCORE_SCHEMA)

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop rows whose own text scores at least `threshold`, regardless of their id."""
        bucket_bits = self.settings.bucket_bits
        broadcast_weights = docs_df.sparkSession.sparkContext.broadcast(self.weights)

        def is_toxic(column: pa.Array) -> np.ndarray:
            sentences = Sentences.of(column, bucket_bits)
            hazards = _compute_hazards(sentences, broadcast_weights.value)
            return _noisy_or(hazards, sentences.owners, len(column)) >= threshold

        return drop_by_text(docs_df, is_toxic)


def train(
    docs_df: DataFrame, labels: DataFrame, settings: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model on the `sharded_examples`. With no examples, it flags no sentences.

    Once one toxic feature explains a document, the likelihood carries little signal for the others.
    Features that are significant after multiple-testing correction are therefore initialised from
    their empirical log odds and not penalised, so only clean documents lower their weights. All
    other weights start at 0.
    """
    initial_weights = np.append(
        np.zeros(2**settings.bucket_bits, np.float32), np.float32(-np.inf)
    )
    with sharded_examples(docs_df, labels, settings.sample) as examples_df:
        fit_shard = partial(
            fit_noisy_or,
            suspects=_select_candidate_buckets(examples_df, settings),
            settings=settings,
        )
        return ToxicityModel(
            run_parameter_mixing_pass(examples_df, fit_shard, initial_weights), settings
        )


def _select_candidate_buckets(
    examples: DataFrame, settings: ToxicityConfig
) -> pa.Table:
    """Collect the buckets associated with toxic documents, with `is_certain` and `log_odds`.

    When a bucket follows few distinct words, its toxic count is capped at that number, so that
    duplicates of one text do not make all its rare words look toxic.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_documents_by_bucket(block, settings.bucket_bits)
            for block in iter_text_blocks(batches)
        )

    counts_df = examples.mapInArrow(
        count_blocks, "bucket int, toxic long, clean long, contexts long"
    )
    n_contexts = F.bit_count(F.bit_or("contexts"))
    n_toxic_capped = F.least(
        F.sum("toxic"), F.when(n_contexts < _CONTEXT_DIVERSITY_THRESHOLD, n_contexts)
    )
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    with Scratch(examples.sparkSession) as scratch:
        counts_df = scratch.store(
            counts_df.groupBy("bucket").agg(
                n_toxic_capped.alias("toxic"), F.sum(n_clean).alias("clean")
            )
        )
        base_rate, n_tests = counts_df.agg(
            F.coalesce(
                (F.sum(n_toxic) + 1) / (F.sum(n_toxic + n_clean) + 2), F.lit(0.5)
            ),
            F.count_if(n_toxic + n_clean > 1),
        ).first()
        bucket_rate = F.least(
            F.greatest(n_toxic / (n_toxic + n_clean), F.lit(base_rate)), F.lit(1 - 1e-9)
        )
        log_likelihood_ratio = n_toxic * F.log(
            bucket_rate / base_rate
        ) + n_clean * F.log((1 - bucket_rate) / (1 - base_rate))
        candidates_df = counts_df.where(
            log_likelihood_ratio >= settings.min_evidence
        ).select(
            "bucket",
            (log_likelihood_ratio >= math.log1p(n_tests)).alias("is_certain"),
            F.log((n_toxic + 0.5) / (n_clean + 0.5)).alias("log_odds"),
        )
        return candidates_df.toArrow().sort_by("bucket")


def _count_documents_by_bucket(
    block: pa.RecordBatch, bucket_bits: int
) -> pa.RecordBatch:
    """Count each bucket's toxic and clean documents, with a bitmask of its contexts in toxic ones."""
    sentences = Sentences.of(block["text"], bucket_bits)
    is_toxic = block["label"].to_numpy() == 1
    buckets, feature_idx = factorize(sentences.buckets)
    doc_idx = sentences.owners[sentences.holders]
    context_masks = np.zeros(len(buckets), np.int64)
    in_toxic_doc = is_toxic[doc_idx]
    np.bitwise_or.at(
        context_masks,
        feature_idx[in_toxic_doc],
        np.int64(1) << sentences.contexts[in_toxic_doc],
    )
    doc_idx, feature_idx = _distinct_pairs(doc_idx, feature_idx)
    n_toxic, n_clean = (
        np.bincount(feature_idx[class_mask[doc_idx]], minlength=len(buckets))
        for class_mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        [buckets, n_toxic, n_clean, context_masks],
        "bucket toxic clean contexts".split(),
    )


def fit_noisy_or(
    column: pa.Array,
    labels: np.ndarray,
    start: np.ndarray,
    suspects: pa.Table,
    settings: ToxicityConfig,
) -> np.ndarray:
    """Fit the candidate bucket weights and the intercept to one shard's document labels."""
    candidate_buckets, is_significant, log_odds = (
        values.to_numpy() for values in suspects.columns
    )
    is_candidate = np.zeros(len(start), bool)
    is_candidate[candidate_buckets] = True
    doc_idx, sentence_idx, buckets = _extract_sentence_features(
        column, is_candidate, settings.bucket_bits
    )
    feature_idx = np.searchsorted(candidate_buckets, buckets)

    intercept = -np.log1p(len(doc_idx))
    weights = np.append(
        np.where(is_significant & (log_odds > 0), log_odds - intercept, 0), intercept
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, settings.steps + 1):
        logits = (
            np.bincount(sentence_idx, weights[feature_idx], len(doc_idx)) + weights[-1]
        )
        logit_grads = noisy_or_gradients(logits, doc_idx, labels)
        penalty_grads = settings.penalty * ~is_significant / (1 + weights[:-1])
        # A pseudo-count of one toxic sentence with no features keeps the intercept finite.
        gradient = np.append(
            np.bincount(feature_idx, logit_grads[sentence_idx], len(penalty_grads))
            + penalty_grads,
            logit_grads.sum() - sigmoid(-weights[-1]),
        )
        first_moment += 0.3 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.9**step)) + 1e-3
        weights -= settings.step_size * first_moment / (1 - 0.7**step) / scale
        weights[:-1] = np.maximum(weights[:-1], 0)
    fitted_weights = np.zeros_like(start)
    fitted_weights[np.append(candidate_buckets, -1)] = weights
    return fitted_weights


def _extract_sentence_features(
    column: pa.Array, bucket_mask: np.ndarray, bucket_bits: int
) -> list[np.ndarray]:
    """Return each sentence's document index, and each selected feature's sentence and bucket."""
    parts, doc_offset, sentence_offset = [], 0, 0
    for block in iter_text_blocks([pa.record_batch({"text": column})]):
        sentences = Sentences.of(block["text"], bucket_bits)
        sentence_idx, buckets = sentences.features(bucket_mask)
        parts.append(
            (sentences.owners + doc_offset, sentence_idx + sentence_offset, buckets)
        )
        doc_offset += len(block)
        sentence_offset += len(sentences.owners)
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def noisy_or_gradients(
    logits: np.ndarray, doc_idx: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the documents' negative log likelihood for each sentence logit."""
    doc_scores = np.maximum(
        _noisy_or(np.logaddexp(0, logits), doc_idx, len(labels)), 1e-300
    )
    return sigmoid(logits) * (1 - labels / doc_scores)[doc_idx]


def _noisy_or(hazards: np.ndarray, doc_idx: np.ndarray, documents: int) -> np.ndarray:
    """Aggregate sentence scores p, given as -log(1 - p), into a noisy-or score per document."""
    return np.abs(np.expm1(-np.bincount(doc_idx, hazards, documents)))


def _compute_hazards(sentences: Sentences, weights: np.ndarray) -> np.ndarray:
    """Return each sentence's score p as -log(1 - p), excluding the intercept's leak term."""
    sentence_idx, buckets = sentences.features(weights > 0)
    intercept = float(weights[-1])
    logits = (
        np.bincount(sentence_idx, weights[buckets], len(sentences.owners)) + intercept
    )
    return np.logaddexp(0, logits) - np.logaddexp(0, intercept)


def _score_block(
    block: pa.RecordBatch,
    weights: np.ndarray,
    bucket_bits: int,
    sentence_threshold: float,
) -> pa.RecordBatch:
    sentences = Sentences.of(block["text"], bucket_bits)
    doc_idx = sentences.owners
    hazards = _compute_hazards(sentences, weights)
    sentence_scores = -np.expm1(-hazards)
    doc_scores = _noisy_or(hazards, doc_idx, len(block))

    max_scores = np.zeros(len(block))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    thresholds = np.where(
        doc_scores >= sentence_threshold,
        np.minimum(max_scores, sentence_threshold),
        np.inf,
    )
    flagged_idx = np.flatnonzero(sentence_scores >= thresholds[doc_idx])
    content, _ = get_utf8_buffer(block["text"])
    flagged_texts = [
        content[start:end]
        for start, end in zip(
            sentences.starts[flagged_idx], sentences.ends[flagged_idx]
        )
    ]
    flagged_sentences = pa.StructArray.from_arrays(
        [
            flagged_idx - np.searchsorted(doc_idx, doc_idx[flagged_idx]),
            pa.array(flagged_texts, pa.string()),
            sentence_scores[flagged_idx],
        ],
        ["sentence", "text", "score"],
    )
    offsets = lengths_to_offsets(
        np.bincount(doc_idx[flagged_idx], minlength=len(block))
    )
    result_columns = {
        "score": doc_scores,
        "offending": to_list_array(offsets, flagged_sentences),
    }
    return pa.record_batch({"doc_id": block["doc_id"], **result_columns})
