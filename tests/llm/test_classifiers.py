"""Tests for the toxicity and quality classifiers on held-out rows. All text is synthetic."""

import random
from collections import defaultdict
from math import copysign, exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from commonpot.llm import quality, toxicity
from commonpot.llm.training import SamplingConfig, sharded_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    sorted_rows,
)

INSULTS = ["grobnik", "snarfle", "quibbet", "yux"]
SMALL_SHARDS = SamplingConfig(shard_bytes=100_000)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 5000),
    (None, "ba de"),
    (6000, "ba"),
    (6000, "ba"),
]
EDGE_CASE_LABELS = [
    (None, 1),
    (5000, 1),
    (5001, 0),
    (5003, None),
    (5004, 7),
    (6000, 0),
    (9999, 1),
]


def make_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, label int").coalesce(1)


def generate_toxicity_sample(seed: int) -> tuple[str, list[tuple[int, str]]]:
    """Return a text and its toxic (index, sentence) pairs; every fifth seed yields insults."""
    rng = random.Random(seed)
    sentences = [generate_text(100 * seed + n, 7) for n in range(rng.randint(2, 30))]
    toxic_indices = sorted(
        rng.sample(range(len(sentences)), rng.randint(1, 2) * (seed % 5 == 0))
    )
    for n in toxic_indices:
        sentences[n] += f" {rng.choice(INSULTS)} {generate_text(n, 2)}"
    return "! ".join(sentences) + ".", [(n, sentences[n]) for n in toxic_indices]


def generate_quality_sample(seed: int) -> str:
    """Generate a text; every fourth seed yields one of three low-quality variants."""
    words = generate_text(seed, 30 + seed % 200).split()
    low_quality = [
        "!! ".join(words).upper(),
        " | ".join(words),
        f"{words[0]} {words[0]} " * 40,
    ]
    return " ".join(words) if seed % 4 else low_quality[seed % 3]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = make_documents_df(
        spark,
        [(n, generate_toxicity_sample(n)[0]) for n in range(600)] + EDGE_CASE_ROWS,
    )
    labels = make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(600)] + EDGE_CASE_LABELS
    )
    return toxicity.train(docs, labels, toxicity.ToxicityConfig(sample=SMALL_SHARDS))


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity_model):
    samples = {n: generate_toxicity_sample(n) for n in range(1000, 1200)}
    rows = toxicity_model.score(
        make_documents_df(spark, [(n, s[0]) for n, s in samples.items()])
    ).collect()
    assert {row.doc_id for row in rows if row.score >= 0.7} == set(range(1000, 1200, 5))
    flagged = {row.doc_id: [sentence[:2] for sentence in row.offending] for row in rows}
    assert flagged == {
        n: toxic_sentences for n, (_, toxic_sentences) in samples.items()
    }


def test_drop_toxic_removes_long_text_with_trailing_insult_and_keeps_edge_cases(
    spark, toxicity_model
):
    toxic_rows = [(6000, f"{EDGE_CASE_TEXTS[-1]} You GROBNIK"), (None, "snarfle")]
    filtered_df = toxicity_model.drop_toxic(
        make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    )
    assert sorted_rows(filtered_df) == sorted_rows(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    wordless_scores_df = toxicity_model.score(
        make_documents_df(spark, [(1, None), (2, ""), (3, "?!")])
    )
    assert sorted_rows(wordless_scores_df) == [(1, 0.0, []), (2, 0.0, []), (3, 0.0, [])]


def test_drop_toxic_filters_by_score_in_single_scan_without_shuffle(
    spark, toxicity_model, out_dir
):
    make_documents_df(
        spark, [(n, generate_toxicity_sample(n)[0]) for n in range(1000, 1050)]
    ).write.parquet(out_dir)
    docs = spark.read.parquet(out_dir)
    filtered_df = toxicity_model.drop_toxic(docs)
    expected_df = toxicity_model.score(docs).where("score < .7")
    plan = get_physical_plan(filtered_df)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert sorted_rows(filtered_df.select("doc_id")) == sorted_rows(
        expected_df.select("doc_id")
    )


def test_noisy_or_gradients_match_finite_differences():
    logits = np.array([-3.0, 0.5, -1.0, 2.0, -6.0])
    doc_indices = np.array([0, 0, 0, 1, 1])

    def loss(values: np.ndarray) -> float:
        non_toxic_probs = 1 / (1 + np.exp(values))
        return -np.log(1 - non_toxic_probs[:3].prod()) - np.log(
            non_toxic_probs[3:].prod()
        )

    expected = [
        (loss(logits + step) - loss(logits - step)) / 2e-6 for step in 1e-6 * np.eye(5)
    ]
    gradients = toxicity.noisy_or_gradients(logits, doc_indices, np.array([1.0, 0.0]))
    assert gradients == pytest.approx(expected, abs=1e-6)


def test_ftrl_updates_match_reference():
    config = quality.QualityConfig(bucket_bits=8, epochs=2)
    texts = pa.array([generate_quality_sample(n) for n in range(12)] + [""])
    labels = np.arange(13) % 4 > 0
    buckets, values, offsets = quality.extract_sparse_features(texts, config)
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def get_weight(bucket: int) -> float:
        thresholded = copysign(max(abs(z[bucket]) - config.l1, 0), z[bucket])
        return -thresholded / (
            (config.beta + sqrt(grad_sq_sums[bucket])) / config.alpha + config.l2
        )

    for start, end, label in 2 * list(zip(offsets, offsets[1:], labels)):
        features = [
            (b, x, get_weight(b)) for b, x in zip(buckets[start:end], values[start:end])
        ]
        error = 1 / (1 + exp(-sum(x * w for _, x, w in features))) - label
        for b, x, w in features:
            new_sq_sum = grad_sq_sums[b] + (error * x) ** 2
            z[b] += (
                error * x
                - (sqrt(new_sq_sum) - sqrt(grad_sq_sums[b])) / config.alpha * w
            )
            grad_sq_sums[b] = new_sq_sum
    state = quality.follow_the_leader(texts, labels, np.zeros(2 * 257), config)
    assert state[:257] == pytest.approx([z[bucket] for bucket in range(257)])


def test_quality_model_classifies_held_out_rows_regardless_of_partitioning(spark):
    rows = [(n, generate_quality_sample(n)) for n in range(500)] + EDGE_CASE_ROWS
    labels = make_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(400)] + EDGE_CASE_LABELS
    )
    config = quality.QualityConfig(sample=SMALL_SHARDS)
    model = quality.train(make_documents_df(spark, rows), labels, config)
    scores = model.score(make_documents_df(spark, rows)).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (n % 4 > 0) for n, score in scores if n in range(400, 500)
    )
    assert np.count_nonzero(model.weights) < 5000
    retrained = quality.train(
        make_documents_df(spark, rows[::-1], partitions=7), labels, config
    )
    assert np.array_equal(model.weights, retrained.weights)


def test_sampling_deduplicates_valid_ids_and_respects_max_examples(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    labels = make_labels_df(spark, [*EDGE_CASE_LABELS, (6000, 1)])
    with sharded_examples(docs, labels, SamplingConfig()) as shards:
        assert sorted_rows(shards.select("doc_id", "label")) == [
            (5000, 1),
            (5001, 0),
            (6000, 1),
        ]
    with sharded_examples(docs, labels, SamplingConfig(max_examples=2)) as shards:
        assert shards.count() == 2


@pytest.mark.parametrize("classifier, score", [(quality, 0.5), (toxicity, 0.0)])
def test_scores_are_neutral_without_labels(spark, classifier, score):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    model = classifier.train(docs, make_labels_df(spark, []))
    assert {row.score for row in model.score(docs).collect()} == {score}
