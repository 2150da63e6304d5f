"""Detect exact and fuzzy matches of license text using diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. Each hit votes for a
diagonal: the document position minus the template offset. An exact copy of a template puts its
votes on one diagonal. An inserted or deleted word shifts the remaining votes to an adjacent one, so
nearby diagonals are merged. Spans with enough votes are then aligned with the template word by
word. Words are ASCII-lowercased runs of letters and digits.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commonpot.llm.alignment import longest_common_subsequence
from commonpot.llm.arrays import to_list_array
from commonpot.llm.frames import row_key, materialize, texts
from commonpot.llm.license_templates import TEMPLATES, LicenseTemplate
from commonpot.llm.words import (
    ALPHANUMERIC_CLASSES,
    Words,
    hash_ngrams,
    iter_text_blocks,
)
from commonpot.operators.scaling import broadcast_if_small

NGRAM_SIZE = 3
MIN_SIMILARITY = 0.8
MAX_DRIFT = 8
# Templates are sent to every task, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_MATCH_TYPE = pa.struct(
    [
        ("template", pa.int32()),
        ("label", pa.string()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("similarity", pa.float64()),
    ]
)
_SCAN_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<"
    "template: int, label: string, start: long, length: long, similarity: double>>"
)


class _CompiledTemplate(NamedTuple):
    """A template's word hashes, n-gram size, maximum diagonal gap and similarity threshold."""

    label: str
    verbatim: bool
    words: np.ndarray
    width: int
    drift: int
    min_similarity: float

    @property
    def min_votes(self) -> int:
        """Lower bound on the matching n-grams in any span that meets the similarity threshold.

        A deleted word breaks at most n of them, and an inserted word at most n - 1.
        """
        size, ngram_size = len(self.words), self.width
        max_lost_ngrams = max(
            ngram_size * (size - matched)
            + (ngram_size - 1) * math.ceil(matched / self.min_similarity - matched)
            for matched in range(math.floor(size * self.min_similarity), size + 1)
        )
        return max(1, size - ngram_size + 1 - max_lost_ngrams)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    min_similarity: float = MIN_SIMILARITY,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Find license template matches in each document.

    Returns one row per input row: `doc_id`, `n_words` and `matches` ordered by position. Each match
    has the `template` index, `label`, zero-based `start` and `length` in words, and `similarity`:
    the number of aligned words divided by the template or span length, whichever is greater.

    Every occurrence of a verbatim template is reported. When fuzzy matches mostly overlap, only the
    most similar is kept, with ties broken by template order. Null text is treated as empty. Null
    and duplicate IDs are passed through, and duplicate rows get identical results.
    """
    patterns = [
        _compile_template(template, ngram_size, min_similarity, max_drift)
        for template in templates
    ]
    if sum(len(pattern.words) for pattern in patterns) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )

    def verify_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"], ALPHANUMERIC_CLASSES)
            hashes = words.hashes()
            matches = [
                _verified(hashes[start:end], spans, patterns) if spans else []
                for spans, start, end in zip(
                    block["spans"].to_pylist(), words.bounds, words.bounds[1:]
                )
            ]
            columns = {
                "n_words": words.counts,
                "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **columns})

    keyed_docs = texts(docs, row_key())
    spans = materialize(_find_candidate_spans(_join_ngram_votes(keyed_docs, patterns)))
    return keyed_docs.join(broadcast_if_small(spans), "row", "left").mapInArrow(
        verify_spans, _SCAN_SCHEMA
    )


def _compile_template(
    template: LicenseTemplate, ngram_size: int, min_similarity: float, max_drift: int
) -> _CompiledTemplate:
    word_hashes = Words.of(pa.array([template.text]), ALPHANUMERIC_CLASSES).hashes()
    if not len(word_hashes):
        raise ValueError(f"a template for {template.label} has no words")
    ngram_size = min(ngram_size, len(word_hashes))
    if template.verbatim:
        return _CompiledTemplate(template.label, True, word_hashes, ngram_size, 0, 1.0)
    # Consecutive occurrences have diagonals one template length apart and must not be merged.
    drift = min(max_drift, len(word_hashes) // 4)
    return _CompiledTemplate(
        template.label, False, word_hashes, ngram_size, drift, min_similarity
    )


def _join_ngram_votes(
    keyed_docs: DataFrame, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Join on n-gram hash to pair each document `position` with every matching template `offset`."""
    ngram_sizes = sorted({pattern.width for pattern in patterns})

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            words = Words.of(block["text"], ALPHANUMERIC_CLASSES)
            hashes = words.hashes()
            for ngram_size in ngram_sizes:
                ngrams, offsets = hash_ngrams(hashes, words.bounds, ngram_size)
                column = to_list_array(offsets, ngrams.view(np.int64))
                yield pa.record_batch({"row": block["row"], "grams": column})

    entries = []
    for template_id, pattern in enumerate(patterns):
        size = len(pattern.words)
        ngrams, _ = hash_ngrams(pattern.words, np.array([0, size]), pattern.width)
        metadata = template_id, size, pattern.drift, pattern.min_votes
        entries += [
            (ngram, offset, *metadata)
            for offset, ngram in enumerate(ngrams.view(np.int64).tolist())
        ]
    ngram_index = keyed_docs.sparkSession.createDataFrame(
        entries,
        "gram long, offset int, template int, size int, drift int, min_votes int",
    )
    ngrams = keyed_docs.select("row", "text").mapInArrow(
        extract_ngrams, "row struct<id: long, text_hash: long>, grams array<long>"
    )
    positions = ngrams.select("row", F.posexplode("grams").alias("position", "gram"))
    return positions.join(F.broadcast(ngram_index), "gram")


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Count votes per diagonal, merge nearby diagonals, and collect each row's candidate `spans`."""
    diagonals = votes.groupBy(
        *("row", "template", "size", "drift", "min_votes"),
        (F.col("position") - F.col("offset")).alias("diagonal"),
    ).agg(F.count("*").alias("votes"))
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "drift"
    )
    bands = (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy("row", "template", "band", "min_votes")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(F.col("diagonal") - F.col("drift")).alias("start"),
            F.max(F.col("diagonal") + F.col("size") + F.col("drift")).alias("end"),
        )
    )
    return (
        bands.where(F.col("votes") >= F.col("min_votes"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("template", "start", "end")).alias("spans"))
    )


def _verified(
    words: np.ndarray, spans: list[dict], patterns: Sequence[_CompiledTemplate]
) -> list[tuple]:
    matches = []
    for span in spans:
        pattern = patterns[span["template"]]
        start = max(span["start"], 0)
        offset, length, similarity = _find_best_alignment(
            words[start : span["end"]], pattern.words
        )
        if similarity >= pattern.min_similarity:
            matches.append((-similarity, span["template"], start + offset, length))

    selected = []
    covered_mask = np.zeros(len(words), bool)
    for neg_similarity, template_id, start, length in sorted(matches):
        if not patterns[template_id].verbatim:
            if covered_mask[start : start + length].mean() > 0.5:
                continue
            covered_mask[start : start + length] = True
        selected.append(
            (template_id, patterns[template_id].label, start, length, -neg_similarity)
        )
    return sorted(selected, key=lambda match: (match[2], match[0]))


def _find_best_alignment(
    span: np.ndarray, template: np.ndarray
) -> tuple[int, int, float]:
    """Return the start, length and similarity of the subspan that best aligns with the template."""
    if np.array_equal(span, template):
        return 0, len(span), 1.0
    aligned = _tighten_alignment(span, longest_common_subsequence(span, template))
    best = 0, 0, 0.0
    for i, start in enumerate(aligned.tolist()):
        lengths = aligned[i:] - start + 1
        similarities = np.arange(1, len(lengths) + 1) / np.maximum(
            lengths, len(template)
        )
        best_idx = similarities.argmax()
        if similarities[best_idx] > best[2]:
            best = start, int(lengths[best_idx]), float(similarities[best_idx])
    return best


def _tighten_alignment(span: np.ndarray, aligned: np.ndarray) -> np.ndarray:
    """Shift each aligned word to its occurrence nearest the middle to avoid outlying matches."""
    middle = len(aligned) // 2
    for i in reversed(range(middle)):
        aligned[i] += np.flatnonzero(
            span[aligned[i] : aligned[i + 1]] == span[aligned[i]]
        )[-1]
    for i in range(middle + 1, len(aligned)):
        start = aligned[i - 1] + 1
        aligned[i] = start + np.argmax(span[start : aligned[i] + 1] == span[aligned[i]])
    return aligned
