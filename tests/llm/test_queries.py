"""Test the named queries on sample and empty tables."""

import hashlib
import html
import os
import re
import zlib
from functools import cache

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from commonpot.llm import queries
from tests.llm.corpus import (
    SCHEMAS,
    alphanumeric,
    blank_separated,
    sorted_rows,
    write_corpus,
)

COLUMNS = {
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,perplexity:double",
    "cross_site_line_removal": "doc_id:bigint,text:string,n_lines:bigint,n_removed:bigint",
    "similar_document_groups": "doc_id:bigint,n_shingles:bigint,component_id:bigint,"
    "representative_id:bigint",
    "benchmark_contamination": "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,"
    "items_sha256:string,contaminated:boolean",
    "page_main_text": "page_id:bigint,url:string,text:string,n_chars:bigint,neighbour_id:bigint,"
    "n_shared:bigint",
    "license_mentions": "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int,"
    "n_offending:bigint,worst_sentence:string",
    "exact_copy_groups": "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,"
    "text_sha256:string",
    "quality_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "piece_round_trip": "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
}


@pytest.fixture(scope="module")
def result(spark, sample):
    return cache(lambda name: getattr(queries, name)(spark, sample).collect())


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, name):
    result_df = getattr(queries, name)(spark, write_corpus(tmp_path))
    assert result_df.schema.simpleString() == f"struct<{COLUMNS[name]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "name", ["cross_site_line_removal", "benchmark_contamination", "exact_copy_groups"]
)
def test_query_matches_equivalent_sql(result, sample, name):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{sample}/{table_name}.parquet").create_view(table_name)
        expected = conn.sql(queries.get_equivalent_sql(name)).fetchall()
    assert sorted_rows(result(name)) == sorted_rows(expected)


def test_language_model_outperforms_unigram_on_held_out_documents(result, sample):
    rows = result("language_model_scores")
    assert {row.doc_id: (row.held_out, row.n_tokens) for row in rows} == {
        doc_id: (assign_fold(doc_id, 10) == 0, len(blank_separated(text)) + 1)
        for doc_id, text in column(sample, "documents", "text").items()
    }
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_main_text_matches_article_element(result, sample):
    def extract_article_text(page: str) -> str:
        (inner_html,) = re.findall("<article>(.*)</article>", page, re.DOTALL)
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in column(sample, "pages", "html").items()
    }
    assert {row.page_id: row.text for row in result("page_main_text")} == expected
    assert all(row.n_chars == len(row.text) for row in result("page_main_text"))


def test_license_mentions_have_expected_counts_and_positions(result, sample):
    label_by_phrase = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    texts = column(sample, "documents", "text")
    for row in result("license_mentions"):
        text = b" ".join([b"", *alphanumeric(texts.pop(row.doc_id)), b""]).decode()
        matches = list(re.finditer(f" ({'|'.join(label_by_phrase)})(?= )", text))
        word_offsets = [text.count(" ", 0, match.start()) for match in matches] or [
            None
        ]
        labels = {label_by_phrase[match[1]] for match in matches}
        assert row[2:6] == (
            len(matches),
            word_offsets[0],
            word_offsets[-1],
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert not texts


@pytest.mark.parametrize(
    "name, label, folds, fold",
    [("toxicity_scores", "toxic", 3, 1), ("quality_scores", "quality", 5, 0)],
)
def test_classifiers_are_accurate_on_held_out_documents(
    result, sample, name, label, folds, fold
):
    rows = result(name)
    labels = column(sample, "labels", label)
    assert all(row.held_out == (assign_fold(row.doc_id, folds) == fold) for row in rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)


def test_round_trip_digests_match_sentencepiece(result, sample):
    processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_MODEL_FILE)
    )
    expected = []
    for doc_id, text in column(sample, "documents", "text").items():
        ids = processor.encode(text)
        payloads = ",".join(map(str, ids)), processor.decode(ids)
        digests = (hashlib.sha256(payload.encode()).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests))
    assert sorted_rows(result("piece_round_trip")) == sorted_rows(expected)
