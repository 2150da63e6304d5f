"""Count the bigrams of a corpus in shards of bounded size.

Tokens are whitespace-separated words, ASCII-lowercased, plus one end token per text, which also
serves as the context of the first word. Common tokens are encoded by frequency rank, which makes
them cheap to shuffle; the rest are encoded as 63-bit hashes. The encoding only affects partitioning
and storage size, never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import hash64, factorize, places, sum_by_group
from commonpot.llm.frames import Scratch
from commonpot.llm.parcels import (
    PACKET_SCHEMA,
    pack_by_shard,
    filter_by_kind,
    unpack_records,
)
from commonpot.llm.words import NON_WHITESPACE_CLASSES, Words, iter_text_blocks

# A bigram with its counts in all texts (`seen`) and in the training texts (`learned`).
BIGRAM_DTYPE = np.dtype(
    [("context", "u8"), ("word", "u8"), ("seen", "i8"), ("learned", "i8")]
)
# A word's frequency and distinct successor and predecessor counts in one shard's training bigrams.
WORD_COUNTS_DTYPE = np.dtype(
    [("word", "u8"), ("count", "i8"), ("followers", "i8"), ("leaders", "i8")]
)
# A lookup request for a word's statistics; `asker` is the requesting shard.
REQUEST_DTYPE = np.dtype([("word", "u8"), ("asker", "i4")])

BLOCK_BYTES = 4 << 20

_HASHED_FLAG = np.uint64(2**63)
_END_TOKEN = _HASHED_FLAG
_MIN_BLOCK_FREQUENCY = 3


def shard_for_words(words: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the id of the shard that owns each word's statistics."""
    return hash64(words) % np.uint64(num_shards)


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash (context, word) pairs of token codes."""
    return hash64(contexts) ^ hash64(words, 1)


@dataclass(frozen=True)
class ShardLayout:
    """Common word hashes ordered by frequency rank, and the number of shards."""

    common: np.ndarray
    shards: int

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context code, token code and text index for every token."""
        hashes, counts = _hash_tokens(texts)
        ranks = places(hashes, self.common)
        codes = np.where(ranks < 0, hashes, ranks.astype(np.uint64))
        return np.roll(codes, 1), codes, np.repeat(np.arange(len(texts)), counts)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Decode token codes to word hashes, which are independent of the layout."""
        hashes = codes.copy()
        hashes[codes < _HASHED_FLAG] = self.common[codes[codes < _HASHED_FLAG]]
        return hashes

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Shard bigrams by their rare word to limit lookup fan-out, or by both if both are common."""
        rarer_codes = np.maximum(contexts, words)
        return shard_for_words(
            np.where(rarer_codes < _HASHED_FLAG, contexts << 32 | words, rarer_codes),
            self.shards,
        )


def plan_shard_layout(
    docs: DataFrame, max_common_words: int, tokens_per_shard: int
) -> ShardLayout:
    """Size shards by token count, and rank up to `max_common_words` words that recur in a block."""

    def count_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            hashes, _ = _hash_tokens(block["text"])
            words, counts = np.unique(hashes, return_counts=True)
            is_frequent = counts >= _MIN_BLOCK_FREQUENCY
            # Count all remaining words under the sentinel 0, which is never a word hash.
            words = np.append(words[is_frequent].view(np.int64), 0)
            counts = np.append(counts[is_frequent], counts[~is_frequent].sum())
            yield pa.record_batch({"word": words, "count": counts})

    with Scratch(docs.sparkSession) as scratch:
        counts_df = scratch.store(
            docs.select("text")
            .mapInArrow(count_frequent_words, "word long, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        num_tokens = counts_df.agg(F.sum("count")).first()[0] or 0
        ranked_df = counts_df.where(F.col("word") != 0).orderBy(F.desc("count"), "word")
        common_hashes = (
            ranked_df.limit(max_common_words)
            .toArrow()["word"]
            .to_numpy()
            .astype(np.uint64)
        )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return ShardLayout(
        common_hashes, max(parallelism, math.ceil(num_tokens / tokens_per_shard))
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, NON_WHITESPACE_CLASSES)
    return (
        np.insert(words.hashes() | _HASHED_FLAG, words.bounds[1:], _END_TOKEN),
        words.counts + 1,
    )


def aggregate_bigrams(
    contexts: np.ndarray,
    words: np.ndarray,
    total_counts: np.ndarray,
    training_counts: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Sum counts by bigram. Returns the `BIGRAM_DTYPE` fields and each input's group index."""
    keys, group_ids = factorize(hash_bigrams(contexts, words))
    representative_idx = np.empty(len(keys), np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    fields = {
        "context": contexts[representative_idx],
        "word": words[representative_idx],
        "seen": sum_by_group(group_ids, total_counts, len(keys)),
        "learned": sum_by_group(group_ids, training_counts, len(keys)),
    }
    return fields, group_ids


def count_bigrams(
    docs: DataFrame, layout: ShardLayout, min_popular_count: int
) -> DataFrame:
    """Count bigrams across all texts, and separately across the training rows flagged `learned`.

    Returns packets of these kinds:
        repeated: `BIGRAM_DTYPE` records with a training count above one, in their own shard.
        popular: `BIGRAM_DTYPE` records of common-word bigrams seen `min_popular_count` times or more.
        counts: `WORD_COUNTS_DTYPE` records, routed to the shard that owns the word.
        needed: `REQUEST_DTYPE` records for the words of the repeated bigrams.
        mentioned: `REQUEST_DTYPE` records for the words of all bigrams, and for all common words.
    """

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            contexts, words, doc_indices = layout.pairs(block["text"])
            is_training = block["learned"].to_numpy(zero_copy_only=False)[doc_indices]
            bigrams, _ = aggregate_bigrams(
                contexts, words, np.ones_like(is_training), is_training
            )
            shard_ids = layout.shard_of(bigrams["context"], bigrams["word"])
            yield from pack_by_shard(
                "pairs", BIGRAM_DTYPE, shard_ids, **bigrams
            ).to_batches()

    def count_shard(packets: pa.Table) -> pa.Table:
        shard_id = packets["shard"][0].as_py()
        partial_counts = unpack_records(packets, "pairs", BIGRAM_DTYPE)
        bigrams, _ = aggregate_bigrams(
            *(partial_counts[field] for field in BIGRAM_DTYPE.names)
        )
        del partial_counts
        ranks = np.arange(len(layout.common), dtype=np.uint64)
        words, indices = factorize(
            np.concatenate([ranks, bigrams["context"], bigrams["word"]])
        )
        context_idx, word_idx = np.split(indices[len(ranks) :], 2)
        owner_shards = shard_for_words(words, layout.shards)
        is_training = bigrams["learned"] > 0
        counts = {
            "count": sum_by_group(word_idx, bigrams["learned"], len(words)),
            "followers": sum_by_group(context_idx, is_training, len(words)),
            "leaders": sum_by_group(word_idx, is_training, len(words)),
        }
        is_repeated = bigrams["learned"] > 1
        is_popular = (bigrams["seen"] >= min_popular_count) & (
            np.maximum(context_idx, word_idx) < len(ranks)
        )
        is_needed = np.zeros(len(words), bool)
        is_needed[context_idx[is_repeated]] = is_needed[word_idx[is_repeated]] = True
        return pa.concat_tables(
            [
                pack_by_shard(
                    "repeated",
                    BIGRAM_DTYPE,
                    shard_id,
                    **{f: v[is_repeated] for f, v in bigrams.items()}
                ),
                pack_by_shard(
                    "popular",
                    BIGRAM_DTYPE,
                    shard_id,
                    **{f: v[is_popular] for f, v in bigrams.items()}
                ),
                pack_by_shard(
                    "counts", WORD_COUNTS_DTYPE, owner_shards, word=words, **counts
                ),
                pack_by_shard(
                    "needed",
                    REQUEST_DTYPE,
                    owner_shards[is_needed],
                    word=words[is_needed],
                    asker=shard_id,
                ),
                pack_by_shard(
                    "mentioned", REQUEST_DTYPE, owner_shards, word=words, asker=shard_id
                ),
            ]
        )

    packets_df = docs.select("text", "learned").mapInArrow(count_blocks, PACKET_SCHEMA)
    return packets_df.groupBy("shard").applyInArrow(count_shard, PACKET_SCHEMA)


def collect_top_bigrams(
    packets_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the keys and training counts of up to `limit` of the most frequent bigrams."""

    def unpack_popular_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams = unpack_records(pa.table(batch), "popular", BIGRAM_DTYPE)
            keys = hash_bigrams(bigrams["context"], bigrams["word"]).view(np.int64)
            yield pa.record_batch(
                {"key": keys, "seen": bigrams["seen"], "learned": bigrams["learned"]}
            )

    popular_df = filter_by_kind(packets_df, "popular").mapInArrow(
        unpack_popular_bigrams, "key long, seen long, learned long"
    )
    top_bigrams = popular_df.orderBy(F.desc("seen"), "key").limit(limit).toArrow()
    return (
        top_bigrams["key"].to_numpy().astype(np.uint64),
        top_bigrams["learned"].to_numpy(),
    )
