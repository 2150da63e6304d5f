"""Named queries that each apply one operator to a full table and return per-row results.

The data directory stores each table as `<table>.parquet`: `documents` (doc_id, text, source),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commonpot.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    licenses,
    line_dedup,
    page_differencing,
    pitman_yor,
    quality,
    sentence_pieces,
    toxicity,
)
from commonpot.llm.license_templates import LICENSE_NAMES, TEMPLATES

TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of a query, written against views of the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor model trained on 90% of them and a unigram baseline."""
    is_holdout = _is_holdout(folds=10, fold=0)
    scores_df = pitman_yor.score_documents(
        read_table(spark, data_dir, "documents"), ~is_holdout
    )
    return scores_df.select(
        *("doc_id", is_holdout, "n_tokens", "n_known", "train_tokens"),
        F.col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def cross_site_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that appear in five or more sources."""
    return line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles have a Jaccard similarity of 0.9 or more."""
    docs_df = read_table(spark, data_dir, "documents")
    return jaccard.find_near_duplicate_groups(
        docs_df, jaccard.SimilarityConfig(width=3, threshold=0.9)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, in spans of ten or more words."""
    overlaps_df = decontamination.find_benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = page_differencing.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    return extracted_df.withColumn("text", F.array_join("blocks", " ")).select(
        *("page_id", "url", "text"),
        F.length("text").cast("long").alias("n_chars"),
        *("neighbour_id", "n_shared"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses; the `base` columns cover the three common names."""
    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    name_template_ids = [TEMPLATES.index(name) for name in LICENSE_NAMES]
    name_matches = F.filter(
        "matches", lambda match: match["template"].isin(name_template_ids)
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return scanned_df.withColumn("named", name_matches).select(
        *("doc_id", "n_words"),
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and return its highest-scoring flagged sentence."""
    scores_df = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    most_toxic = F.array_max(F.arrays_zip("offending.score", "offending.text"))
    return scores_df.select(
        *("doc_id", _is_toxicity_holdout(), "score"),
        _predict_label(toxicity.THRESHOLD),
        F.size("offending").cast("long").alias("n_offending"),
        most_toxic["text"].alias("worst_sentence"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups_df = exact_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumnRenamed("digest", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality model trained on 80% of the labelled ones."""
    docs_df = read_table(spark, data_dir, "documents")
    is_holdout = _is_holdout(folds=5, fold=0)
    model = quality.train(
        docs_df, _read_labels(spark, data_dir, "quality").where(~is_holdout)
    )
    return model.score(docs_df).select(
        "doc_id", is_holdout, "score", _predict_label(0.3)
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash the token ids and the decoded text."""
    return with_token_digests(read_table(spark, data_dir, "documents")).drop("ids")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on two thirds of the labelled documents."""
    labels_df = _read_labels(spark, data_dir, "toxic").where(~_is_toxicity_holdout())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels_df)


def with_token_digests(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and the `ids`.

    The model defaults to `TOKENIZER_MODEL_FILE` in the local directory set by TOKENIZER_DIR.
    """
    model_path = (
        model_path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_MODEL_FILE).absolute()}"
    )
    vocabulary = sentence_pieces.Vocabulary.load(docs_df.sparkSession, model_path)
    joined_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return sentence_pieces.encode(docs_df, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _is_holdout(folds: int, fold: int) -> Column:
    """Flag the documents in one fold, assigned by CRC32 of the id. Null ids are held out."""
    in_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    return F.coalesce(in_fold, F.lit(True)).alias("held_out")


def _is_toxicity_holdout() -> Column:
    return _is_holdout(folds=3, fold=1)


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
