"""Test encoding and decoding against the sentencepiece library."""

import os
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from commonpot.llm.queries import TOKENIZER_MODEL_FILE
from commonpot.llm.sentence_pieces import Vocabulary, decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, sorted_rows

deterministic_settings = settings(deadline=None, database=None, derandomize=True)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" " * num_spaces + "a" + " " * num_spaces for num_spaces in range(70)),
    "<s> <unk> <0x41> </s> ▁marks▁▁ �",
    "".join(chr(0x4E00 + n * 7 % 3000) for n in range(2000)),
    "therethere" * 300,
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


@deterministic_settings
@given(st.lists(st.text() | st.text("aet h▁\n=", max_size=120), max_size=8))
def test_encode_matches_sentencepiece(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [vocabulary.library.encode(text) for text in texts]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999), max_size=12), max_size=5
    )
)
def test_decode_matches_sentencepiece(vocabulary, sequences):
    batch = [*sequences, *([1, *sequence, 0, 2] for sequence in sequences)]
    decoded = vocabulary.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [vocabulary.library.decode(ids) for ids in batch]


def test_word_splitting_does_not_change_token_ids(vocabulary):
    texts = pa.array([text or "" for text in TEXTS])
    assert vocabulary.encode(texts).equals(
        replace(vocabulary, splits_words=False).encode(texts)
    )


def test_encode_decode_round_trips_all_rows(spark, vocabulary):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "One")]
    processor = vocabulary.library
    encoded_df = encode(make_documents_df(spark, rows), vocabulary, checked_share=1)
    assert sorted_rows(encoded_df) == sorted_rows(
        (doc_id, processor.encode(text or "")) for doc_id, text in rows
    )
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert sorted_rows(decode(encoded_df, vocabulary)) == sorted_rows(expected)


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(spark, vocabulary):
    ids = vocabulary.library.encode("a b")
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, *ids])], "doc_id long, ids array<long>"
    )
    assert sorted_rows(decode(encoded_df, vocabulary)) == [(1, ""), (2, "a b")]
    with pytest.raises(ValueError):
        vocabulary.decode(pa.array([[32_000]]))


def test_encode_fails_on_mismatch_with_sentencepiece(spark, vocabulary):
    reversed_merges = replace(vocabulary.merges, ranks=-vocabulary.merges.ranks)
    docs_df = make_documents_df(spark, [(1, EDGE_CASE_TEXTS[-1])])
    with pytest.raises(PythonException, match="does not give the ids"):
        encode(docs_df, replace(vocabulary, merges=reversed_merges)).collect()
