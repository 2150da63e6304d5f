"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input schema. Null and empty texts are never treated as toxic, near duplicates
or contaminated; they count as exact duplicates of each other, so one of them is retained.
"""

from pyspark.sql import DataFrame, SparkSession

from commonpot.llm import decontamination, exact_dedup, jaccard, queries
from commonpot.llm.frames import materialize
from commonpot.storage import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the stored toxicity labels and drop the documents it flags."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a 10-word span of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    return queries.with_token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table and return the final stage's output.

    Each stage's output is written as Parquet to `out_dir/<stage name>`, which must not exist yet,
    and read back for the next stage. `out_dir` defaults to a new directory in shared storage.
    """
    output_root = resolve_output_folder(spark, out_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
