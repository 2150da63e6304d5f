"""Test the prefix-filtered similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from commonpot.llm.frames import Scratch
from commonpot.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from commonpot.llm.shingles import (
    compute_adaptive_prefixes,
    choose_required_matches,
    estimate_shard_count,
)
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    blank_separated,
    make_documents_df,
    generate_text,
    sorted_rows,
)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"typo{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    variants = [
        apply_random_edits(generate_text(1, 120), rng.randrange(6), rng)
        for _ in range(150)
    ]
    edit_chain = [generate_text(2, 100)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    prefixes = [
        generate_text(3, length)
        for length in (2, 3, 4, 5, 11, 12, 20, 22, 24, 82, 92, 102)
    ]
    boilerplate = [
        f"{generate_text(4, 60)} {generate_text(10 + n, n)}" for n in range(30)
    ]
    short_texts = [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    long_variant = apply_random_edits(EDGE_CASE_TEXTS[-1], 200, rng)
    texts = [
        *variants,
        *edit_chain,
        *prefixes,
        *boilerplate,
        *short_texts,
        *EDGE_CASE_TEXTS,
        None,
        long_variant,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


ROWS = generate_rows()


def build_shingle_sets(width: int) -> dict[int, frozenset]:
    words_by_doc = {doc_id: tuple(blank_separated(text)) for doc_id, text in ROWS}
    return {
        doc_id: frozenset(
            words[i : i + width] for i in range(max(len(words) - width + 1, 1)) if words
        )
        for doc_id, words in words_by_doc.items()
    }


def reference_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int, float]]:
    return [
        (left_id, right_id, intersection_size / union_size)
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingle_sets.items()), 2
        )
        if (intersection_size := len(left & right))
        and 100 * intersection_size
        >= threshold_pct * (union_size := len(left) + len(right) - intersection_size)
    ]


@pytest.mark.parametrize(
    "similarity, settings",
    [
        (SimilarityConfig(3, 0.9), {}),
        (
            SimilarityConfig(5, 0.8, crowded_from=3, list_piece=8, shard_shingles=5000),
            NO_BROADCAST_SETTINGS,
        ),
    ],
    ids=["usual", "finely spread"],
)
def test_groups_match_connected_components_of_similar_pairs(
    spark, configure, similarity, settings
):
    configure(settings)
    shingle_sets = build_shingle_sets(similarity.width)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _ in reference_similar_pairs(
        shingle_sets, round(100 * similarity.threshold)
    ):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (
            doc_id,
            len(shingles),
            min(groups[doc_id]),
            min(m for m in groups[doc_id] if shingle_sets[m] == shingles),
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    assert sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, ROWS), similarity)
    ) == sorted_rows(expected)


@pytest.mark.parametrize("width, percent", [(3, 90), (2, 50)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, width, percent):
    first_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(build_shingle_sets(width).items())
    }
    expected = reference_similar_pairs(
        {doc_id: shingles for shingles, doc_id in first_ids.items()}, percent
    )
    assert any(similarity == percent / 100 for _, _, similarity in expected)
    pairs_df = find_similar_pairs(
        make_documents_df(spark, ROWS), SimilarityConfig(width, percent / 100)
    )
    assert sorted_rows(pairs_df) == sorted_rows(expected)


def test_prefix_is_extended_only_while_estimated_cost_decreases():
    assert (
        choose_required_matches(np.array([1, 1, 2, 9000, 9000, 9000]), 3, size=30) == 1
    )
    assert (
        choose_required_matches(np.array([50, 50, 50, 50, 50, 9000]), 3, size=500) == 3
    )
    assert choose_required_matches(np.array([50, 50, 50, 50, 50, 50]), 3, size=500) == 4


def test_each_additional_required_match_extends_prefix_by_one(spark):
    with Scratch(spark) as scratch:
        docs_df = make_documents_df(spark, ROWS)
        ratio = SimilarityConfig(threshold=0.9).ratio
        prefixes_df = compute_adaptive_prefixes(
            docs_df, 3, ratio, 8, estimate_shard_count(docs_df, 10_000), scratch
        )
        rows = prefixes_df.where("size(prefix) > 0").collect()
    assert len({row.matches for row in rows}) > 2
    assert all(
        row.skipped + len(row.prefix) == row.size // 10 + row.matches for row in rows
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    text = generate_text(5, 200)
    other_text = generate_text(6, 200)
    expected_rows = [
        (2, text),
        (2, "same id"),
        (None, other_text),
        (8, ""),
        (8, ""),
        (9, None),
        (None, "x"),
    ]
    duplicate_rows = [
        (2, text),
        (3, text.upper()[:1] + text[1:]),
        (None, f"{text} more"),
        (None, other_text),
    ]
    docs_df = make_documents_df(spark, expected_rows + duplicate_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_rows(deduplicated_df) == sorted_rows(
        make_documents_df(spark, expected_rows)
    )
