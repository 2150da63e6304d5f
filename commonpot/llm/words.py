"""Vectorized tokenization and hashing of Arrow text columns, with no Python object per word."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commonpot.llm.arrays import (
    lengths_to_offsets,
    extend_hashes,
    hash64,
    concat_ranges,
    run_offsets,
    run_start_mask,
)

BLOCK_BYTES = 2 << 20

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def build_char_class_table(*patterns: bytes) -> bytes:
    """Build a translation table from each byte to the first character class its lowercase matches.

    Classes are numbered from 1, and 0 marks a separator. A word is a run of bytes in one class.
    """

    def classify_byte(byte: bytes) -> int:
        return next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, byte)
            ),
            0,
        )

    return bytes(classify_byte(bytes([value]).lower()) for value in range(256))


_NON_WHITESPACE = rb"[^\x20\x09-\x0D]"
_ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

NON_WHITESPACE_CLASSES = build_char_class_table(_NON_WHITESPACE)
ALPHANUMERIC_CLASSES = build_char_class_table(_ALPHANUMERIC)
WORD_AND_PUNCTUATION_CLASSES = build_char_class_table(_ALPHANUMERIC, _NON_WHITESPACE)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about `block_bytes` of `text`, without splitting any text."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(offsets // block_bytes)):
            yield batch.slice(start, end - start)


def get_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, content = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        bytes(memoryview(content or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans to 64 bits, reading eight bytes at a time."""
    chunks = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        masked_chunks = (
            chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return hash64(extend_hashes(remaining_bytes.astype(np.uint64), masked_chunks))

    hashes = hash_chunks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ids] - 1) // 8
    span_ids = np.repeat(long_ids, tail_counts)
    tail_offsets = 8 * concat_ranges(np.ones_like(long_ids), tail_counts)
    tail_hashes = hash_chunks(
        starts[span_ids] + tail_offsets, lengths[span_ids] - tail_offsets
    )
    hashes[long_ids] = hash64(
        hashes[long_ids]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as ordered word spans over one buffer.

    Attributes:
        content: The concatenated bytes of the texts.
        starts, lengths: The byte offset and length of each word in `content`.
        bounds: Word offsets; text `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: bytes, keep_case: bool = False
    ) -> "Words":
        """Tokenize texts using a table from `build_char_class_table`. Lowercasing is ASCII-only."""
        content, text_offsets = get_utf8_buffer(texts)
        class_ids = np.frombuffer(content.translate(class_table), np.uint8)
        is_boundary = np.append(run_start_mask(class_ids), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        starts = boundaries[word_indices]
        return cls(
            content if keep_case else content.lower(),
            starts,
            boundaries[word_indices + 1] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each word."""
        return hash_spans(self.content, self.starts, self.lengths)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams within each text; return the hashes and their per-text offsets."""
    ngram_hashes = word_hashes
    for shift in range(1, ngram_size):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], word_hashes[shift:])
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    return ngram_hashes[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
