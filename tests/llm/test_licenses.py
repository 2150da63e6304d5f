"""Test license scanning against a naive phrase search and on deliberately edited notices."""

import pytest

from commonpot.llm.license_templates import NOTICES, TEMPLATES, LicenseTemplate
from commonpot.llm.licenses import scan_licenses
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    alphanumeric,
    make_documents_df,
    generate_text,
    sorted_rows,
)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_finds_all_occurrences_of_verbatim_phrases(spark, configure, settings):
    configure(settings)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "MIT-License mit license mit"),
        (21, "license general public; general general PUBLIC\nlicense, submit license"),
        (22, f"{generate_text(1, 20_000)} Apache License"),
        (
            23,
            "general private license, apache 2 license, CC BY-NC 4.0. All rights reserved",
        ),
        (24, "mit license " * 2000),
        (25, "the MIT license"),
        (25, "the MIT license"),
        (25, "the same id"),
        (None, "GNU Lesser General Public License"),
    ]
    phrases = [
        (n, t.label, alphanumeric(t.text))
        for n, t in enumerate(TEMPLATES)
        if t.verbatim
    ]
    expected = []
    for doc_id, text in rows:
        words = alphanumeric(text)
        matches = [
            (template_id, label, start, len(phrase), 1.0)
            for start in range(len(words))
            for template_id, label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        expected.append((doc_id, len(words), matches))
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    assert sorted_rows(
        (n, w, list(map(tuple, m))) for n, w, m in actual
    ) == sorted_rows(expected)


def test_matches_edited_notices_across_adjacent_diagonals(spark):
    rows, expected = [], {}
    for n, notice in enumerate(NOTICES):
        words = [word.decode() for word in alphanumeric(notice.text)]
        num_words = len(words)
        edited = [
            *words[:7],
            "two",
            "more",
            *words[7:12],
            *words[13:-3],
            "other",
            *words[-2:],
        ]
        rows += [
            (
                n,
                f"{generate_text(n, 50)} {' '.join(edited)} {generate_text(n, 5)} {notice.text} {notice.text}",
            ),
            (100 + n, " ".join(words[: num_words // 2])),
            (200 + n, " ".join(words[num_words // 2 :] + words[: num_words // 2])),
        ]
        expected[n] = [
            (notice.label, 50, num_words + 1, (num_words - 2) / (num_words + 1)),
            (notice.label, 56 + num_words, num_words, 1.0),
            (notice.label, 56 + 2 * num_words, num_words, 1.0),
        ]
    actual = {
        row.doc_id: [
            match[1:] for match in row.matches if not TEMPLATES[match.template].verbatim
        ]
        for row in scan_licenses(make_documents_df(spark, rows)).collect()
    }
    assert {
        doc_id: matches for doc_id, matches in actual.items() if matches
    } == expected


def test_custom_templates_replace_defaults_and_must_contain_words(spark):
    docs_df = make_documents_df(spark, [(1, "Strictly CONFIDENTIAL, MIT license")])
    (row,) = scan_licenses(
        docs_df, [LicenseTemplate("closed", "confidential", verbatim=True)]
    ).collect()
    assert [(match.label, match.start) for match in row.matches] == [("closed", 1)]
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [LicenseTemplate("blank", "...")])
