"""Encoding and decoding with a SentencePiece BPE vocabulary that has byte fallback.

No shuffle is needed. Each Arrow batch is split into words, BPE merges run once per distinct word
(see `piece_merging`), and the resulting pieces are copied to every occurrence. The sentencepiece
library parses the model file, applies the model's normalisation, and is the reference
implementation used to verify each batch.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from commonpot.llm.arrays import lengths_to_offsets, to_list_array, concat_ranges
from commonpot.llm.frames import texts
from commonpot.llm.piece_merging import Merges
from commonpot.llm.words import iter_text_blocks, get_utf8_buffer

VERIFY_FRACTION = 0.1

_SPACE_SYMBOL = "▁"
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class Vocabulary:
    """A model's lookup tables. They have a fixed size and are serialised with the tasks.

    Attributes:
        library: The reference sentencepiece processor for the same model.
        characters: The piece id of each code point, or -1; the last entry covers all higher ones.
        bytes_ids: The piece id of each byte.
        surfaces: The bytes that each id decodes to.
        loses_space: Whether an id's leading space is dropped at the start of a text.
        splits_words: True if no piece crosses a word boundary.
    """

    library: SentencePieceProcessor
    merges: Merges
    characters: np.ndarray
    bytes_ids: np.ndarray
    surfaces: pa.Array
    loses_space: np.ndarray
    splits_words: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a model file from any file system Spark supports; only the driver needs access."""
        sc = spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        stream = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).open(
            hadoop_path
        )
        try:
            return cls.of(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @classmethod
    def of(cls, model_proto: bytes) -> "Vocabulary":
        """Build the lookup tables from a serialised model.

        Raises:
            ValueError: The model has no byte fallback, or BPE merges do not reproduce its output.
        """
        processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = processor.id_to_piece(list(range(len(processor))))
        byte_ids = processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        if not all(processor.is_byte(byte_ids)):
            raise ValueError("the vocabulary has no byte fallback")
        special_surfaces = {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        } | {
            piece_id: processor.decode([piece_id]).encode()
            for piece_id in range(len(pieces))
            if processor.is_control(piece_id) or processor.is_unknown(piece_id)
        }
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special_surfaces
        }
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        char_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        char_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        surfaces = [piece.replace(_SPACE_SYMBOL, " ").encode() for piece in pieces]
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_SYMBOL)
        vocabulary = cls(
            processor,
            Merges.of(
                piece_to_id, np.array(processor.get_score(list(range(len(pieces)))))
            ),
            char_ids,
            np.array(byte_ids, np.int32),
            pa.array(
                [
                    special_surfaces.get(piece_id, text)
                    for piece_id, text in enumerate(surfaces)
                ],
                pa.binary(),
            ),
            np.array(
                [adds_dummy_prefix and text.startswith(b" ") for text in surfaces]
            ),
            not any(re.search(rb"[^ ] ", text) for text in surfaces),
        )
        probe_texts = pa.array([" ".join(piece_to_id), "".join(piece_to_id)])
        vocabulary.check(probe_texts, vocabulary.encode(probe_texts))
        return vocabulary

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Encode non-null texts without adding BOS or EOS tokens."""
        normalised = pa.array(
            self.library.normalize(column.to_pylist()), pa.large_string()
        )
        content, text_offsets = get_utf8_buffer(
            pc.replace_substring(normalised, _SPACE_SYMBOL, " ")
        )
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self.splits_words
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        piece_ids, piece_offsets = self.merges.apply(*self._symbols(words.dictionary))
        word_idx = words.indices.to_numpy()
        lengths = np.diff(piece_offsets)[word_idx]
        id_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return to_list_array(
            id_offsets, piece_ids[concat_ranges(piece_offsets[word_idx], lengths)]
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split words into initial BPE symbols: characters, with byte fallback for unknown ones."""
        content, offsets = get_utf8_buffer(words)
        byte_values = np.frombuffer(content, np.uint8)
        escaped_text = content.decode().replace(" ", _SPACE_SYMBOL)
        char_ids = self.characters.take(
            np.frombuffer(escaped_text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        char_starts = np.flatnonzero(byte_values & 0xC0 != 0x80)
        symbols = self.bytes_ids[byte_values]
        symbols[char_starts[char_ids >= 0]] = char_ids[char_ids >= 0]
        is_symbol = np.repeat(
            char_ids < 0, np.diff(char_starts, append=len(byte_values))
        )
        is_symbol[char_starts] = True
        return symbols[is_symbol], lengths_to_offsets(is_symbol)[offsets]

    def decode(self, column: pa.ListArray) -> pa.Array:
        """Decode lists of ids, replacing each invalid UTF-8 byte with U+FFFD."""
        ids = column.flatten().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            raise ValueError("an id lies outside the vocabulary")
        content, piece_offsets = get_utf8_buffer(self.surfaces.take(ids))
        text_offsets = piece_offsets[
            lengths_to_offsets(column.value_lengths().to_numpy())
        ]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        is_nonempty = starts < ends
        first_nonempty_piece = (
            np.searchsorted(piece_offsets, starts[is_nonempty], side="right") - 1
        )
        starts[is_nonempty] += self.loses_space[ids[first_nonempty_piece]]
        return pa.array(
            [_decode_utf8(content[start:end]) for start, end in zip(starts, ends)],
            pa.string(),
        )

    def check(self, column: pa.Array, ids: pa.ListArray) -> None:
        """Raise a ValueError if the ids or decoded texts differ from the sentencepiece library's."""
        expected = self.library.encode(column.to_pylist(), num_threads=1)
        if not ids.equals(pa.array(expected, ids.type)):
            raise ValueError(
                "merging by score does not give the ids of the sentencepiece library"
            )
        if self.decode(ids).to_pylist() != [
            self.library.decode(token_ids) for token_ids in expected
        ]:
            raise ValueError(
                "decoding does not give the text of the sentencepiece library"
            )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    checked_share: float = VERIFY_FRACTION,
) -> DataFrame:
    """Return each input row's `doc_id` and token `ids`, plus the `decoded` text if `round_trip`.

    Null and empty texts produce no ids. In every batch, an evenly spaced fraction `checked_share`
    of the documents is verified against the sentencepiece library, and any mismatch fails the job.
    A value of 1 verifies every document and takes about three times as long, with the same output.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids = vocabulary.encode(block["text"])
            if sample_size := math.ceil(len(block) * checked_share):
                sample_idx = np.arange(sample_size) * len(block) // sample_size
                vocabulary.check(block["text"].take(sample_idx), ids.take(sample_idx))
            decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return texts(docs_df).mapInArrow(encode_blocks, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    Null ids are skipped, and a null array decodes to an empty string. An out-of-range id fails the
    job, because it means the ids were produced with a different vocabulary.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = vocabulary.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": decoded})

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    ids_df = encoded_df.select(F.col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
