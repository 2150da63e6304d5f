"""Test the sharded language model against a single-machine implementation of the same sampler."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from commonpot.llm.pitman_yor import PitmanYorConfig, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    blank_separated,
    make_documents_df,
    generate_text,
    sorted_rows,
)

FAST_SETTINGS = PitmanYorConfig(burn_in=1, samples=2)
BOUNDARY_TOKEN = b" "

# The synthetic text has highly predictable bigrams. A third of the rows are duplicates.
TEXTS = [
    " ".join(f"{w} {w}x" for w in generate_text(seed, 60).split())
    for seed in range(1, 81)
]
ROWS = [
    *enumerate([*TEXTS, *[TEXTS[1]] * 45, *EDGE_CASE_TEXTS]),
    (None, "one"),
    (None, ""),
    (7, "ba de"),
]


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 5 != 0


def get_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    return list(pairwise([BOUNDARY_TOKEN, *blank_separated(text), BOUNDARY_TOKEN]))


@pytest.fixture(scope="module")
def scored(spark):
    return score_documents(
        make_documents_df(spark, ROWS), F.col("doc_id") % 5 != 0, FAST_SETTINGS
    ).collect()


@pytest.fixture(scope="module")
def pair_counts() -> Counter:
    return Counter(
        pair
        for doc_id, text in ROWS
        if is_training_doc(doc_id)
        for pair in get_bigrams(text)
    )


def marginal_counts(counts: dict, key_index: int) -> Counter:
    totals = Counter()
    for pair, count in counts.items():
        totals[pair[key_index]] += count
    return totals


def test_token_counts_and_unigram_baseline_match_reference(scored, pair_counts):
    unigram_counts = marginal_counts(pair_counts, 1)
    tokens_by_doc = defaultdict(list)
    total = unigram_counts.total()
    for doc_id, text in ROWS:
        tokens_by_doc[doc_id] += [word for _, word in get_bigrams(text)]
    assert len(scored) == len(tokens_by_doc)
    for row in scored:
        token_counts = [unigram_counts[word] for word in tokens_by_doc[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == total
        log_probs = (
            log10((count + 0.1) / (total + 0.1 * (len(unigram_counts) + 1)))
            for count in token_counts
        )
        assert row.unigram_score == pytest.approx(sum(log_probs), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_scores_match_reference_sampler_within_tolerance(scored, pair_counts):
    rng = np.random.default_rng(5)
    parent_params = FAST_SETTINGS.parent
    context_params = FAST_SETTINGS.contexts
    context_counts = marginal_counts(pair_counts, 0)
    base_prob = 1 / (len(context_counts) + 1)

    def sample_table_counts(params, customers: dict, rates: list) -> Counter:
        rng_keys = rng.integers(0, 2**63, len(rates))
        tables = params.draw_tables(
            np.array(list(customers.values())), np.array(rates), rng_keys
        )
        return Counter(dict(zip(customers, tables.tolist())))

    def sample_table_rate(params, tables: int) -> float:
        return params.discount * rng.gamma(params.strength / params.discount + tables)

    def predict_prob(
        params, customers, tables, total_customers, total_tables, backoff_prob
    ) -> float:
        new_table_weight = (
            params.strength + params.discount * total_tables
        ) * backoff_prob
        return (customers - params.discount * tables + new_table_weight) / (
            params.strength + total_customers
        )

    tables, parent_tables = Counter(pair_counts.keys()), Counter(context_counts.keys())
    mean_probs = dict.fromkeys(
        (pair for _, text in ROWS for pair in get_bigrams(text)), 0.0
    )
    for sweep in range(FAST_SETTINGS.burn_in + FAST_SETTINGS.samples):
        parent_counts = marginal_counts(tables, 1)
        weights = {
            w: rng.gamma(n - parent_params.discount * parent_tables[w])
            for w, n in parent_counts.items()
        }
        base_weight = rng.gamma(
            parent_params.strength + parent_params.discount * parent_tables.total()
        )
        total_weight = sum(weights.values()) + base_weight
        context_rates = {
            context: sample_table_rate(context_params, n)
            for context, n in marginal_counts(tables, 0).items()
        }
        rates = [
            context_rates[u] * (weights[w] + base_weight * base_prob) / total_weight
            for u, w in pair_counts
        ]
        tables = sample_table_counts(context_params, pair_counts, rates)
        context_tables, parent_counts = marginal_counts(tables, 0), marginal_counts(
            tables, 1
        )
        rates = [
            sample_table_rate(parent_params, parent_tables.total()) * base_prob
        ] * len(parent_counts)
        parent_tables = sample_table_counts(parent_params, parent_counts, rates)
        parent_totals = parent_counts.total(), parent_tables.total()
        for u, w in mean_probs if sweep >= FAST_SETTINGS.burn_in else ():
            parent_prob = predict_prob(
                parent_params,
                parent_counts[w],
                parent_tables[w],
                *parent_totals,
                base_prob,
            )
            prob = predict_prob(
                context_params,
                pair_counts[u, w],
                tables[u, w],
                context_counts[u],
                context_tables[u],
                parent_prob,
            )
            mean_probs[u, w] += prob / FAST_SETTINGS.samples

    expected = Counter()
    for doc_id, text in ROWS:
        expected[doc_id] += sum(log10(mean_probs[pair]) for pair in get_bigrams(text))
    assert {row.doc_id: row.score for row in scored} == pytest.approx(
        expected, rel=0.02, abs=0.4
    )
    assert sum(row.score for row in scored) == pytest.approx(
        expected.total(), rel=0.002
    )


def test_bigram_model_outperforms_unigram_on_held_out_documents(scored):
    held_out = [row for row in scored if row.doc_id in range(0, len(TEXTS), 5)]
    assert sum(row.score for row in held_out) > 0.85 * sum(
        row.unigram_score for row in held_out
    )


def test_scores_are_invariant_to_partitioning_sharding_and_skew_handling(spark, scored):
    sharded_config = replace(
        FAST_SETTINGS, shard_tokens=3000, common_words=40, popular_pairs=15
    )
    docs_df = make_documents_df(spark, ROWS[::-1], partitions=5)
    rescored_df = score_documents(docs_df, F.col("doc_id") % 5 != 0, sharded_config)
    assert sorted_rows(rescored_df) == sorted_rows(scored)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None)])
    result_df = score_documents(
        docs_df, F.lit(None), PitmanYorConfig(burn_in=0, samples=1)
    )
    assert sorted_rows(result_df) == [(1, 3, 0, 0, 0, 0, 1), (2, 1, 0, 0, 0, 0, 1)]
