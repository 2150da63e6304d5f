"""Tests for suffix-array decontamination against a brute-force reference implementation."""

from collections import defaultdict

import pytest

from commonpot.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    find_longest_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric,
    make_documents_df,
    get_physical_plan,
    generate_text,
    sorted_rows,
)

QUESTION = generate_text(21, 40).split()
OTHER = generate_text(22, 15).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:17] + OTHER)),
    (3, "Short, item!"),
    (3, "one"),
    (None, "an item without id"),
    (4, "echo " * 12),
    (5, None),
    (6, "..."),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, f"before {' '.join(QUESTION)} after"),
    (21, " ".join(QUESTION[20:29])),
    (22, " ".join(QUESTION[29:38])),
    (23, " -- ".join(QUESTION[30:]).replace("b", "B")),
    (24, " ".join(QUESTION[:17] + OTHER + ["gap"] + OTHER)),
    (25, "short. ITEM short"),
    (25, "short. ITEM short"),
    (25, "short items"),
    (None, "An item without id"),
    (None, "item short"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return (
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
        .coalesce(1)
        .cache()
    )


def find_matching_spans(text: str | None):
    """Yield (item, item start, document start, match length) for each pair of matching words."""
    words = alphanumeric(text)
    word_positions = defaultdict(list)
    for doc_start, word in enumerate(words):
        word_positions[word].append(doc_start)
    for item in set(BENCHMARK_ITEMS):
        item_words = alphanumeric(item[1])
        for item_start, word in enumerate(item_words):
            for doc_start in word_positions[word]:
                matches = [
                    a == b
                    for a, b in zip(
                        item_words[item_start:],
                        words[doc_start : doc_start + len(item_words)],
                    )
                ]
                yield item, item_start, doc_start, [*matches, False].index(False)


def reference_overlap(doc_id: int | None, text: str | None) -> tuple:
    matches = [
        (item_id, start, length)
        for (item_id, item_text), _, start, length in find_matching_spans(text)
        if length >= min(10, len(alphanumeric(item_text)))
    ]
    spans = {
        (start, length): set(range(start, start + length))
        for _, start, length in matches
    }
    maximal_spans = sorted(
        span for span in spans if not any(spans[span] < spans[other] for other in spans)
    )
    item_ids = sorted(
        {str(item_id) for item_id, _, _ in matches if item_id is not None}
    )
    return (
        doc_id,
        len(alphanumeric(text)),
        maximal_spans,
        len(set().union(*spans.values())),
        item_ids,
    )


@pytest.mark.parametrize("part_bytes", [10_000, 150], ids=["whole", "in parts"])
def test_overlap_spans_match_reference(spark, benchmark, part_bytes):
    rows = find_benchmark_overlaps(
        make_documents_df(spark, ROWS, 1), benchmark, part_bytes=part_bytes
    ).collect()
    actual = [
        (*row[:2], [tuple(match) for match in row.matches], *row[3:]) for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(reference_overlap(*row) for row in ROWS)
    assert (20, 42, [(1, 40)], 40, ["10", "2"]) in actual


@pytest.mark.parametrize("part_bytes", [10_000, 150], ids=["whole", "in parts"])
def test_drops_only_contaminated_rows(spark, benchmark, part_bytes):
    clean_rows = [row for row in ROWS if not reference_overlap(*row)[3]]
    filtered_df = drop_contaminated(
        make_documents_df(spark, ROWS), benchmark, part_bytes=part_bytes
    )
    assert sorted_rows(filtered_df) == sorted_rows(make_documents_df(spark, clean_rows))


def test_drop_contaminated_uses_single_scan_without_shuffle(spark, benchmark, out_dir):
    make_documents_df(spark, ROWS).write.parquet(out_dir)
    plan = get_physical_plan(drop_contaminated(spark.read.parquet(out_dir), benchmark))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_empty_benchmark_drops_no_rows(spark, benchmark):
    assert drop_contaminated(
        make_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)


def test_finds_longest_match_per_suffix_across_shards(spark, benchmark):
    best_matches = {}
    for doc_id, text in ROWS:
        for item, item_start, doc_start, length in find_matching_spans(text):
            candidate = (-length, doc_id is not None, doc_id, doc_start)
            best_matches[item, item_start] = min(
                best_matches.get((item, item_start), candidate), candidate
            )
    expected = [
        (item_id and str(item_id), item_start, -neg_length, doc_id, doc_start)
        for ((item_id, _), item_start), (
            neg_length,
            _,
            doc_id,
            doc_start,
        ) in best_matches.items()
    ]
    assert sorted_rows(
        find_longest_matches(make_documents_df(spark, ROWS), benchmark)
    ) == sorted_rows(expected)
