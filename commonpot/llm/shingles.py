"""Shingle sets and adaptive prefix filtering for set similarity joins.

Shingles are ordered globally by ascending frequency. Two sets that share at least `o` shingles must
then share `k` among the first `size - o + k` of each, for every k up to `o`. A longer prefix reads
more posting lists but requires more matches, leaving fewer candidate pairs to verify (Wang, Li
and Feng, "Can We Beat the Prefix Filtering?", 2012). Each set uses the k with the lowest estimated
cost, based on corpus-wide document frequencies.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    hash64,
    sorted_distinct,
    sum_by_group,
)
from commonpot.llm.frames import Scratch, row_key, texts
from commonpot.llm.parcels import (
    PACKET_SCHEMA,
    pack_by_shard,
    filter_by_kind,
    unpack_records,
)
from commonpot.llm.words import (
    NON_WHITESPACE_CLASSES,
    Words,
    hash_ngrams,
    iter_text_blocks,
)

# A token is the top 48 bits of a shingle's hash. Collisions can only add candidates.
# A `slot` is a shingle's index among the distinct shingles in its block of documents.
_TOKEN_COUNT_DTYPE = np.dtype(
    [("token", "i8"), ("block", "i8"), ("slot", "i4"), ("documents", "i4")]
)
_FREQUENCY_DTYPE = np.dtype([("token", "i8"), ("slot", "i4"), ("documents", "i8")])
# A set's slots are delta-encoded to keep values small: `step` is the change from the previous slot.
_MEMBER_DTYPE = np.dtype([("step", "i4")])
_SET_DTYPE = np.dtype(
    [(field, "i8") for field in ("id", "text_hash", "size", "high", "low")]
)
_PREFIX_SCHEMA = (
    "id long, text_hash long, size long, high long, low long, "
    "matches long, skipped long, prefix array<long>"
)

_BLOCK_BYTES = 4 << 20
# Reading one posting list entry costs about as much as verifying this many shingles.
_POSTING_COST = 16


def build_shingle_sets(
    column: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes, each text's indices into them, and text offsets.

    A text with fewer than `width` words is padded to one shingle; a text with no words has none.
    """
    words = Words.of(column, NON_WHITESPACE_CLASSES)
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
    hashes, offsets = hash_ngrams(
        padded, lengths_to_offsets(words.counts + pad_lengths), width
    )
    shingles, slots = np.unique(hash64(hashes).view(np.int64), return_inverse=True)
    doc_keys = np.arange(len(column) + 1) << 32
    member_keys = sorted_distinct(np.repeat(doc_keys[:-1], np.diff(offsets)) | slots)
    return shingles, member_keys & 0xFFFFFFFF, np.searchsorted(member_keys, doc_keys)


def choose_required_matches(
    frequencies: np.ndarray, base_length: int, size: int
) -> int:
    """Choose the cheapest required match count k, given the longest allowed prefix's frequencies.

    The number of postings for a prefix is known. Each candidate accounts for k of them, including
    at least one in the base prefix, which gives an upper bound on the number of candidates.
    """
    posting_counts = np.cumsum(frequencies - 1.0)[base_length - 1 :]
    max_candidates = np.minimum(
        posting_counts[0], posting_counts // np.arange(1, len(posting_counts) + 1)
    )
    return int(np.argmin(_POSTING_COST * posting_counts + size * max_candidates)) + 1


def estimate_shard_count(docs_df: DataFrame, shingles_per_shard: int) -> int:
    """Estimate the shard count for a target of `shingles_per_shard`, with at least one per core."""
    # A word and its separator average about six bytes, and never take fewer than two.
    estimated_shingles = (
        texts(docs_df).agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / 6
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(estimated_shingles / shingles_per_shard))


def compute_adaptive_prefixes(
    docs_df: DataFrame,
    width: int,
    threshold: Fraction,
    max_matches: int,
    n_shards: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each shingle set's `row` key, `size`, 128-bit `digest`, `matches` and `prefix`.

    The prefix omits its first `skipped` tokens, which are unique to the document. It is empty if
    so many tokens are unique that no other set can reach the similarity threshold.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 24
        for block_id, block in enumerate(
            iter_text_blocks(batches, _BLOCK_BYTES), first_block_id
        ):
            yield from _scan_block(block, block_id, width, n_shards).to_batches()

    def compute_prefixes(parcels: pa.Table) -> pa.Table:
        return _compute_block_prefixes(parcels, threshold, max_matches)

    keyed_df = texts(docs_df, row_key()).select("row.*", "text")
    with Scratch(docs_df.sparkSession) as scan_scratch:
        scanned_df = scan_scratch.store(
            keyed_df.mapInArrow(scan_partition, PACKET_SCHEMA)
        )
        shared_df = (
            filter_by_kind(scanned_df, "counts")
            .groupBy("shard")
            .applyInArrow(_count_shared_tokens, PACKET_SCHEMA)
        )
        block_groups = (
            filter_by_kind(scanned_df, "sets", "members")
            .union(shared_df)
            .groupBy("shard")
        )
        return scratch.store(
            block_groups.applyInArrow(compute_prefixes, _PREFIX_SCHEMA).select(
                F.struct("id", "text_hash").alias("row"),
                F.struct("high", "low").alias("digest"),
                *("size", "matches", "skipped", "prefix"),
            )
        )


def _scan_block(
    block: pa.RecordBatch, block_id: int, width: int, n_shards: int
) -> pa.Table:
    """Pack a block's token counts, partitioned by token range, and its sets, keyed by block id."""
    shingles, slots, offsets = build_shingle_sets(block["text"], width)
    tokens = (shingles >> 16) + 2**47
    counts = {
        "token": tokens,
        "slot": np.arange(len(tokens)),
        "documents": np.bincount(slots, minlength=len(tokens)),
    }
    high, low = (
        np.diff(
            lengths_to_offsets(hash64(shingles, salt).view(np.int64)[slots])[offsets]
        )
        for salt in (1, 2)
    )
    row_keys = {name: block[name].to_numpy() for name in ("id", "text_hash")}
    return pa.concat_tables(
        [
            pack_by_shard(
                "counts",
                _TOKEN_COUNT_DTYPE,
                tokens // (2**48 // n_shards + 1),
                block=block_id,
                **counts,
            ),
            pack_by_shard(
                "members", _MEMBER_DTYPE, block_id, step=np.diff(slots, prepend=0)
            ),
            pack_by_shard(
                "sets",
                _SET_DTYPE,
                block_id,
                size=np.diff(offsets),
                high=high,
                low=low,
                **row_keys,
            ),
        ]
    )


def _count_shared_tokens(parcels: pa.Table) -> pa.Table:
    """Return the document frequencies of tokens found in multiple documents, keyed by block id."""
    counts = unpack_records(parcels, "counts", _TOKEN_COUNT_DTYPE)
    tokens, token_idx = np.unique(counts["token"], return_inverse=True)
    frequencies = sum_by_group(token_idx, counts["documents"], len(tokens))[token_idx]
    is_shared = frequencies > 1
    token, block_id, slot = (
        counts[name][is_shared] for name in ("token", "block", "slot")
    )
    return pack_by_shard(
        "shared",
        _FREQUENCY_DTYPE,
        block_id,
        token=token,
        slot=slot,
        documents=frequencies[is_shared],
    )


def _compute_block_prefixes(
    parcels: pa.Table, threshold: Fraction, max_matches: int
) -> pa.Table:
    sets = unpack_records(parcels, "sets", _SET_DTYPE)
    shared = unpack_records(parcels, "shared", _FREQUENCY_DTYPE)
    slots = np.cumsum(unpack_records(parcels, "members", _MEMBER_DTYPE)["step"])
    frequencies = np.ones(slots.max(initial=0) + 1, np.int64)
    tokens = np.zeros_like(frequencies)
    frequencies[shared["slot"]], tokens[shared["slot"]] = (
        shared["documents"],
        shared["token"],
    )

    sizes = sets["size"]
    offsets = lengths_to_offsets(sets["size"])
    singleton_counts = np.diff(lengths_to_offsets(frequencies[slots] == 1)[offsets])
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    base_lengths = sizes - min_overlaps + 1
    required_matches = np.ones(len(sets), np.int64)
    prefixes = [tokens[:0]] * len(sets)
    for i in np.flatnonzero((sizes > 0) & (singleton_counts < base_lengths)):
        # Slots are in hash order, so a stable sort breaks ties consistently across blocks.
        doc_slots = slots[offsets[i] : offsets[i + 1]]
        base_length = base_lengths[i]
        longest_prefix = doc_slots[
            np.argsort(frequencies[doc_slots], kind="stable")[
                : base_length + max_matches - 1
            ]
        ]
        required_matches[i] = choose_required_matches(
            frequencies[longest_prefix], base_length, sizes[i]
        )
        prefixes[i] = tokens[
            longest_prefix[singleton_counts[i] : base_length + required_matches[i] - 1]
        ]
    prefix_array = to_list_array(
        lengths_to_offsets([len(prefix) for prefix in prefixes]),
        np.concatenate(prefixes),
    )
    set_columns = {name: sets[name] for name in _SET_DTYPE.names}
    return pa.table(
        {
            **set_columns,
            "matches": required_matches,
            "skipped": singleton_counts,
            "prefix": prefix_array,
        }
    )
