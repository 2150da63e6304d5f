"""Tests for exact deduplication against a dict-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from commonpot.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    sha256,
)
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    sorted_rows,
)

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::2], *["hot"] * 600, "hot ", "Hot", "not"]
    ),
    *[(None, "hot"), (None, "nameless"), (None, "nameless")],
    *[(900, "twice"), (900, "twice"), (900, "same id")],
]

# Use text length as a weak digest to force hash collisions.
parametrize_digest = pytest.mark.parametrize("digest", [sha256, F.length])


def expected_survivors() -> dict[str, tuple[int | None, int]]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in groups.items()
    }


@parametrize_digest
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_assigns_each_row_to_its_duplicate_group(spark, configure, digest, settings):
    configure(settings)
    groups = expected_survivors()
    expected = [
        (doc_id, *groups[text or ""], doc_id == groups[text or ""][0])
        for doc_id, text in ROWS
    ]
    result_df = find_duplicate_groups(
        make_documents_df(spark, ROWS, partitions=5), salts=2, digest=digest
    )
    assert sorted_rows(result_df.drop("digest")) == sorted_rows(expected)


@parametrize_digest
def test_keeps_one_unchanged_row_per_text(spark, digest):
    docs = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, digest=digest)
    output_rows = deduped_df.collect()
    input_rows = docs.collect()
    assert deduped_df.dtypes == docs.dtypes and all(
        row in input_rows for row in output_rows
    )
    expected = [(doc_id, text) for text, (doc_id, _) in expected_survivors().items()]
    assert sorted_rows(
        (row.doc_id, row.text or "") for row in output_rows
    ) == sorted_rows(expected)


def test_plan_has_two_shuffles_with_partial_aggregation_and_no_python_udfs(
    spark, sample
):
    plan = get_physical_plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert plan.count("Exchange") == plan.count("partial_max_by") == 2
    assert "Python" not in plan and "Arrow" not in plan
