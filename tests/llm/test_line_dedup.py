"""Test cross-site line deduplication against exact distinct site counts."""

from collections import defaultdict

import pytest

from commonpot.llm.line_dedup import remove_boilerplate
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
)


def reference_line_dedup(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.encode().strip():
                sites_by_line[line.encode().strip()].add(site)
    result = []
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip()]) < min_sites
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted_rows(result)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_removes_only_lines_meeting_min_sites_threshold(spark, configure, settings):
    configure(settings)
    rows = [
        *[
            (n, f"slogan of one site\nstory {n}\n\nAccept cookies", "hot")
            for n in range(400)
        ],
        *[
            (500 + n, text, f"site {n % 2}")
            for n, text in enumerate(EDGE_CASE_TEXTS * 3)
        ],
        (
            600,
            " Accept cookies\r\n\nAccept cookies\naccept cookies\non two sites\n",
            "",
        ),
        (601, "Accept cookies", "third"),
        (601, "Accept cookies", "third"),
        (601, "on two sites\n\nend", "third"),
        (None, "on two sites\nAccept cookies", None),
        (602, "Accept cookies\nown\n" * 20_000, "third"),
    ]
    actual = sorted_rows(
        remove_boilerplate(make_documents_df(spark, rows), min_sites=3)
    )
    assert actual == reference_line_dedup(rows, 3)
    assert (7, "slogan of one site\nstory 7\n", 4, 1) in actual
    assert (None, "on two sites", 2, 1) in actual


def test_exact_counts_resolve_borderline_sketch_estimates(spark):
    site_counts = [*range(140, 161), 20, 400]
    rows = [
        (
            site,
            "\n".join(f"{n} sites" for n in site_counts if (site + 7 * n) % 400 < n),
            str(site),
        )
        for site in range(400)
    ]
    result_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=150, sketch_bits=7
    )
    assert sorted_rows(result_df) == reference_line_dedup(rows, 150)
