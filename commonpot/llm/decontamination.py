"""Detect benchmark contamination in training documents using suffix arrays.

Each document shard is indexed by the task that reads it, so the corpus is never shuffled, and every
suffix of every benchmark item is binary-searched in every shard. Words are alphanumeric sequences,
ASCII-lowercased. The benchmark, a table of `item_id` and `text`, is split by size and sent to the
tasks in chunks of about `part_bytes`; each chunk requires one pass over the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    factorize,
    places,
    concat_ranges,
    sorted_distinct,
)
from commonpot.llm.frames import row_key, texts, sanitize_text, drop_by_text
from commonpot.llm.suffix_array import (
    SuffixMatches,
    search_suffixes,
    build_suffix_array,
)
from commonpot.llm.words import ALPHANUMERIC_CLASSES, Words, iter_text_blocks
from commonpot.operators.scaling import checkpoint

WINDOW_WORDS = 10
CHUNK_BYTES = 8 << 20

_SHARD_BYTES = 4 << 20
_OVERLAPS_SCHEMA = (
    "doc_id long, row struct<id: long, text_hash: long>, n_words long, "
    "matches array<struct<start: long, length: long>>, item_ids array<string>"
)
_LONGEST_MATCH_SCHEMA = "item_id string, item_hash long, item_start long, length long, doc_id long, doc_start long"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find spans that match at least `window` words of a benchmark item, or a whole shorter item.

    Returns one row per input row, regardless of id: `doc_id`, `n_words`, the maximal `matches`
    (zero-based `start` and `length`, in words), the number of words they cover (`n_hit`), and the
    distinct matched `item_ids` as sorted strings.

    Null texts have no words, and items without words match nothing. An item with a null id is
    matched but not listed. Duplicate items have no effect, and duplicate rows get the same result.
    """
    overlaps_df = _compute_overlaps(docs, benchmark, window, part_bytes)

    def accumulate_coverage(acc: Column, match: Column) -> Column:
        end = match["start"] + match["length"]
        covered_words = acc["words"] + end - F.greatest(match["start"], acc["end"])
        return F.struct(covered_words.alias("words"), end.alias("end"))

    initial_value = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("words", "end"))
    )
    n_hit = F.aggregate("matches", initial_value, accumulate_coverage)["words"]
    return overlaps_df.select(
        "doc_id", "n_words", "matches", n_hit.alias("n_hit"), "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_benchmark_overlaps` finds a match, preserving all columns.

    For a large benchmark, the remaining documents are checkpointed between chunks so that a task
    never holds more than one chunk.
    """
    _validate_window(window)
    for chunk_idx, part in enumerate(_iter_benchmark_chunks(benchmark, part_bytes)):
        search_fn = partial(_flag_contaminated_in_shard, part=part, window=window)
        docs = drop_by_text(
            checkpoint(docs) if chunk_idx else docs, search_fn, _SHARD_BYTES
        )
    return docs


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Find the longest exact corpus match starting at each word of each benchmark item.

    Returns `item_id`, `item_start`, `length`, `doc_id` and `doc_start`; words absent from the corpus
    produce no row. Ties are broken by the smallest `doc_id` and `doc_start`, null ids first.
    """
    matches_df = reduce(
        DataFrame.union,
        (
            _search_chunk(
                texts(docs), part, _find_longest_in_shard, _LONGEST_MATCH_SCHEMA
            )
            for part in _iter_benchmark_chunks(benchmark, part_bytes)
        ),
    )
    best_match = F.min(
        F.struct((-F.col("length")).alias("shortness"), "doc_id", "doc_start")
    )
    return (
        matches_df.groupBy("item_id", "item_hash", "item_start")
        .agg(best_match.alias("best"))
        .select(
            "item_id",
            "item_start",
            (-F.col("best.shortness")).alias("length"),
            "best.*",
        )
        .drop("shortness")
    )


@dataclass(frozen=True)
class _Text:
    """Concatenated texts encoded as word ids, each terminated by 0, with their start offsets."""

    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, word_ids: np.ndarray) -> "_Text":
        return cls(
            np.insert(word_ids, words.bounds[1:], 0),
            lengths_to_offsets(words.counts + 1),
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


@dataclass(frozen=True)
class _BenchmarkChunk:
    """A chunk of benchmark items with its vocabulary of word hashes."""

    items: pa.Table
    vocabulary: np.ndarray
    text: _Text

    def shard(self, column: pa.Array) -> _Text:
        """Encode texts as word ids. Out-of-vocabulary words end a match, like a text terminator."""
        words = Words.of(column, ALPHANUMERIC_CLASSES)
        return _Text.of(words, places(words.hashes(), self.vocabulary) + 1)


def _iter_benchmark_chunks(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[_BenchmarkChunk]:
    """Collect the benchmark one chunk at a time. Always yields at least one, possibly empty."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text()
    ).distinct()
    items_df = items_df.withColumn("item_hash", F.xxhash64("item_id", "text"))
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_chunks = math.ceil((total_bytes or 1) / part_bytes)
    for chunk_idx in range(num_chunks):
        chunk_items = items_df.where(
            F.pmod("item_hash", F.lit(num_chunks)) == chunk_idx
        ).toArrow()
        words = Words.of(chunk_items["text"].combine_chunks(), ALPHANUMERIC_CLASSES)
        vocabulary, word_ids = factorize(words.hashes())
        yield _BenchmarkChunk(
            chunk_items.drop_columns("text"), vocabulary, _Text.of(words, word_ids + 1)
        )


def _search_chunk(
    df: DataFrame,
    part: _BenchmarkChunk,
    search_fn: Callable[[pa.RecordBatch, _BenchmarkChunk], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            search_fn(block, part) for block in iter_text_blocks(batches, _SHARD_BYTES)
        )

    return df.mapInArrow(search_shards, schema)


def _validate_window(window: int) -> None:
    if window < 1:
        raise ValueError("a window has at least one word")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    _validate_window(window)
    texts_df = texts(docs, row_key())
    search_fn = partial(_find_overlaps_in_shard, window=window)
    first_df, *other_dfs = (
        _search_chunk(texts_df, part, search_fn, _OVERLAPS_SCHEMA)
        for part in _iter_benchmark_chunks(benchmark, part_bytes)
    )
    if not other_dfs:
        return first_df

    # The first pass counts each row's occurrences; later passes contribute only their matches.
    matched_dfs = (
        df.where(F.size("matches") > 0).withColumn("copies", F.lit(0))
        for df in other_dfs
    )
    merged_df = (
        reduce(DataFrame.union, matched_dfs, first_df.withColumn("copies", F.lit(1)))
        .groupBy("doc_id", "row", "n_words")
        .agg(
            F.sum("copies").alias("copies"),
            *(
                F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
                    name
                )
                for name in ("matches", "item_ids")
            ),
        )
    )

    def is_maximal(match: Column) -> Column:
        return ~F.exists(
            "matches",
            lambda other: (other != match)
            & (other["start"] <= match["start"])
            & (other["start"] + other["length"] >= match["start"] + match["length"]),
        )

    merged_df = merged_df.withColumn("matches", F.filter("matches", is_maximal))
    exploded_df = merged_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select(*first_df.columns)


def _find_leaked_spans(
    shard: _Text, suffix_array: np.ndarray, part: _BenchmarkChunk, window: int
) -> Iterator[SuffixMatches]:
    """Yield the item suffix matches that span at least `window` words or a whole item."""
    query = part.text.numbers
    for length, starts, low, high in search_suffixes(
        shard.numbers, suffix_array, query
    ):
        if length < window:
            is_whole_item = (query[starts - 1] == 0) & (query[starts + length] == 0)
            starts = starts[is_whole_item]
            low = low[is_whole_item]
            high = high[is_whole_item]
        yield SuffixMatches(length, starts, low, high)


def _flag_contaminated_in_shard(
    column: pa.Array, part: _BenchmarkChunk, window: int
) -> np.ndarray:
    """Flag texts with a leaked span. Stops at `window` words, as longer spans have such a prefix."""
    shard = part.shard(column)
    suffix_array = build_suffix_array(shard.numbers)
    is_contaminated = np.zeros(len(column), bool)
    for matches in islice(
        _find_leaked_spans(shard, suffix_array, part, window), window
    ):
        low, first_idx = np.unique(matches.low, return_index=True)
        is_contaminated[
            shard.owners(
                suffix_array[concat_ranges(low, matches.high[first_idx] - low)]
            )
        ] = True
    return is_contaminated


def _find_overlaps_in_shard(
    block: pa.RecordBatch, part: _BenchmarkChunk, window: int
) -> pa.RecordBatch:
    shard = part.shard(block["text"])
    suffix_array = build_suffix_array(shard.numbers)
    max_lengths = np.zeros(len(suffix_array), np.int64)
    items_by_doc = defaultdict(set)
    for length, starts, low, high in _find_leaked_spans(
        shard, suffix_array, part, window
    ):
        # Matches of equal length have either identical or disjoint suffix array ranges.
        low, first_idx, range_indices = np.unique(
            low, return_index=True, return_inverse=True
        )
        max_lengths[suffix_array[concat_ranges(low, high[first_idx] - low)]] = length
        if length <= window:
            items_by_range = defaultdict(set)
            for range_idx, item_idx in zip(
                range_indices.tolist(), part.text.owners(starts).tolist()
            ):
                items_by_range[range_idx].add(item_idx)
            for range_idx, item_indices in items_by_range.items():
                doc_indices = shard.owners(
                    suffix_array[low[range_idx] : high[first_idx[range_idx]]]
                )
                for doc_idx in sorted_distinct(doc_indices).tolist():
                    items_by_doc[doc_idx] |= item_indices

    starts = np.flatnonzero(max_lengths)
    ends = starts + max_lengths[starts]
    starts = starts[ends > np.maximum.accumulate(np.append(0, ends))[:-1]]
    matches = pa.StructArray.from_arrays(
        [starts - shard.bounds[shard.owners(starts)], max_lengths[starts]],
        ["start", "length"],
    )
    item_ids = [[] for _ in range(len(block))]
    for doc_idx, item_indices in items_by_doc.items():
        matched_ids = (
            part.items["item_id"].take(list(item_indices)).drop_null().unique()
        )
        item_ids[doc_idx] = sorted(matched_ids.to_pylist())
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "row": block["row"],
            "n_words": np.diff(shard.bounds) - 1,
            "matches": to_list_array(np.searchsorted(starts, shard.bounds), matches),
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        }
    )


def _find_longest_in_shard(
    block: pa.RecordBatch, part: _BenchmarkChunk
) -> pa.RecordBatch:
    block = block.sort_by("doc_id", null_placement="at_start")
    shard = part.shard(block["text"])
    query = part.text.numbers
    suffix_array = build_suffix_array(shard.numbers)
    lengths, ranges = np.zeros(len(query), np.int64), np.zeros(
        (len(query), 2), np.int64
    )
    for length, starts, low, high in search_suffixes(
        shard.numbers, suffix_array, query
    ):
        lengths[starts], ranges[starts, 0], ranges[starts, 1] = length, low, high
    starts = np.flatnonzero(lengths)
    ranges, range_indices = np.unique(ranges[starts], axis=0, return_inverse=True)
    positions = np.array(
        [suffix_array[low:high].min() for low, high in ranges], np.int64
    )[range_indices]
    item_indices = part.text.owners(starts)
    doc_indices = shard.owners(positions)
    matched_items = part.items.take(item_indices)
    return pa.record_batch(
        {
            **{
                name: matched_items[name].combine_chunks()
                for name in ("item_id", "item_hash")
            },
            "item_start": starts - part.text.bounds[item_indices],
            "length": lengths[starts],
            "doc_id": block["doc_id"].take(doc_indices),
            "doc_start": positions - shard.bounds[doc_indices],
        }
    )
