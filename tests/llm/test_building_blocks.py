"""Tests for word hashing, record packing, alignment, suffix arrays and DataFrame utilities."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commonpot.llm.alignment import longest_common_subsequence
from commonpot.llm.frames import (
    Scratch,
    skew_aware_join,
    min_shuffle_partitions,
    materialize,
)
from commonpot.llm.parcels import pack_by_shard, unpack_records
from commonpot.llm.suffix_array import search_suffixes, build_suffix_array
from commonpot.llm.words import (
    NON_WHITESPACE_CLASSES,
    ALPHANUMERIC_CLASSES,
    Words,
    iter_text_blocks,
)
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    alphanumeric,
    blank_separated,
    sorted_rows,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
symbol_lists = st.lists(st.integers(0, 3), max_size=40)


@deterministic_settings
@given(st.lists(st.text("aAbZ09 \t\n\x00.é ", max_size=40) | st.text("ab"), max_size=6))
@pytest.mark.parametrize(
    "kinds, plain",
    [(NON_WHITESPACE_CLASSES, blank_separated), (ALPHANUMERIC_CLASSES, alphanumeric)],
    ids=["blanks", "letters"],
)
def test_words_match_reference_tokenizer_and_hash_without_collisions(
    kinds, plain, texts
):
    words = Words.of(pa.array(["ignored", *texts])[1:], kinds)
    tokens = [
        words.content[start:][:length]
        for start, length in zip(words.starts, words.lengths)
    ]
    assert [tokens[a:b] for a, b in pairwise(words.bounds)] == [
        plain(text) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_text_blocks_preserve_texts_without_splitting():
    texts = ["a" * length for length in (0, 3, 50, 0, 4, 4, 4, 0)]
    blocks = [
        b["text"].to_pylist()
        for b in iter_text_blocks([pa.record_batch({"text": texts})], 8)
    ]
    assert len(blocks) > 2 and sum(blocks, []) == texts


@pytest.mark.parametrize("count", [0, 5, 3000])
def test_pack_by_shard_round_trips_records_in_order(count):
    dtype = np.dtype([("number", "i8"), ("flag", "?"), ("pair", "i4", (2,))])
    rng = np.random.default_rng(1)
    numbers = rng.integers(-(2**63), 2**63, count)
    shards = rng.choice([0, 7, 2**40], count)
    pairs = rng.integers(0, 9, (count, 2))
    packed = pack_by_shard("a", dtype, shards, number=numbers, flag=True, pair=pairs)
    assert len(unpack_records(packed, "b", dtype)) == 0
    assert packed["shard"].to_pylist() == sorted(set(shards))
    for row_index, shard in enumerate(packed["shard"].to_pylist()):
        records = unpack_records(packed.slice(row_index, 1), "a", dtype)
        assert np.array_equal(records["number"], numbers[shards == shard])
        assert (
            np.array_equal(records["pair"], pairs[shards == shard])
            and records["flag"].all()
        )


@deterministic_settings
@given(symbol_lists, symbol_lists)
def test_lcs_returns_common_subsequence_of_maximum_length(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            diagonal = dp[i, j] + (a == b)
            dp[i + 1, j + 1] = max(dp[i, j + 1], dp[i + 1, j], diagonal)
    positions = longest_common_subsequence(np.array(first), np.array(second)).tolist()
    remaining = iter(second)
    assert positions == sorted(set(positions)) and all(
        first[pos] in remaining for pos in positions
    )
    assert len(positions) == dp[-1, -1]


@deterministic_settings
@given(symbol_lists, symbol_lists)
def test_suffix_array_finds_all_substring_matches(text, query):
    padded = np.array([*text, 0])
    suffix_array = build_suffix_array(padded)
    matches = {
        (start, length, position)
        for length, *ranges in search_suffixes(
            padded, suffix_array, np.array([*query, 0])
        )
        for start, low, high in zip(*ranges)
        for position in suffix_array[low:high]
    }
    assert matches == {
        (start, end - start, position)
        for end in range(len(query) + 1)
        for start in range(end)
        for position in range(len(text))
        if 0 not in query[start:end]
        and text[position:][: end - start] == query[start:end]
    }


def test_skew_aware_join_distributes_hot_key_and_preserves_rows(spark, configure):
    configure(NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(6000).withColumn("key", F.greatest("id", F.lit(4000)))
    counts_df = materialize(skewed_df.where(F.col("id") < 5000).groupBy("key").count())
    joined_df = skew_aware_join(skewed_df, counts_df, "key", "count", "left")
    assert sorted_rows(joined_df) == sorted_rows(
        skewed_df.join(counts_df, "key", "left")
    )
    assert (
        max(n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect())
        < 2500
    )


@pytest.mark.parametrize("wanted, expected", [(2, 5), (37, 37)])
def test_min_shuffle_partitions_applies_temporary_lower_bound(
    spark, configure, wanted, expected
):
    configure(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )

    def count_shuffle_partitions() -> int:
        return spark.range(100).groupBy(F.col("id") % 50).count().rdd.getNumPartitions()

    with min_shuffle_partitions(spark, wanted):
        assert count_shuffle_partitions() == expected
    assert count_shuffle_partitions() == 5


def test_scratch_cleans_up_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(3))
    entries_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(5)).count() == 5
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == entries_before
    assert materialized_df.count() == 3
