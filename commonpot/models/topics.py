"""Topic modelling of project titles and summaries with spherical k-means.

Every word is hashed to a bucket and weighted by inverse document frequency (IDF), which downweights
boilerplate without dropping any words. A topic's centroid is the normalized mean of its project
vectors. Each iteration assigns all projects and sums their vectors on the executors. Centroids are
initialized from a hash-based sample and sums use fixed-point integers, so the topics do not depend
on partitioning.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commonpot.functions.money import sum_counts, ratio, total
from commonpot.models.features import TEXT_COLUMNS, with_words
from commonpot.models.store import EVALUATION, PREDICTIONS
from commonpot.operators.linking import FUND_ID
from commonpot.operators.scaling import checkpoint
from commonpot.operators.selection import filter_not_null
from commonpot.sinks.releases import Release, publishing

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOPIC_COUNT = 12
WORDS_PER_LABEL = 8
CENTROIDS = "centres"

WORD_BUCKETS = 1 << 18
NUM_ITERATIONS = 5

# Initial centroids come from the best of several clustering trials on a sample of this size.
_INIT_SAMPLE_SIZE = 2000
_INIT_TRIALS = 2
_INIT_ITERATIONS = 30

_SUM_PRECISION = 2.0**-20


@dataclass(frozen=True)
class TopicModel:
    """Sorted observed hash `buckets`, their IDF `weights`, and one row of `centres` per topic."""

    buckets: np.ndarray
    weights: np.ndarray
    centres: np.ndarray
    labels: tuple[str, ...] = ()

    def vectors(self, docs: pa.ListArray) -> "_Vectors":
        """Convert bucket lists to IDF-weighted, L2-normalized vectors, skipping unseen buckets."""
        buckets = docs.flatten().to_numpy()
        doc_indices = np.arange(len(docs))
        is_known = np.isin(buckets, self.buckets)
        doc_indices = np.repeat(doc_indices, docs.value_lengths().to_numpy())[is_known]
        bucket_indices = np.searchsorted(self.buckets, buckets[is_known])
        values = self.weights[bucket_indices]
        return _Vectors(
            doc_indices,
            bucket_indices,
            values / np.sqrt(np.bincount(doc_indices, values**2))[doc_indices],
        )

    def topic_no(self, buckets_col: str) -> Column:
        """Return each document's nearest topic (1-based), or 0 if it has no known words."""

        @F.arrow_udf("int")
        def predict_topic(docs: pa.Array) -> pa.Array:
            vectors = self.vectors(docs)
            topic_ids = np.zeros(len(docs), np.int32)
            topic_ids[vectors.owners] = vectors.nearest(self.centres) + 1
            return pa.array(topic_ids)

        return predict_topic(buckets_col)


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in COO format: document indices (`owners`), bucket indices (`places`), `values`."""

    owners: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Return, for each entry, the index of its document's nearest centroid by cosine similarity."""
        similarities = [
            np.bincount(self.owners, centroid[self.places] * self.values)
            for centroid in centroids
        ]
        return np.argmax(similarities, axis=0)[self.owners]

    def regrouped(self, assignments: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Reassign each document to the topic where it most increases the norm of the vector sum.

        Unlike `nearest`, this excludes a document's own contribution to its current topic, which
        would otherwise keep it stuck in a small cluster.
        """
        doc_count = self.owners.max(initial=-1) + 1
        current_topics, gains = np.full(doc_count, -1), []
        current_topics[self.owners] = assignments
        for topic, topic_sum in enumerate(
            self.sums(assignments, shape) * _SUM_PRECISION
        ):
            sign = np.where(current_topics == topic, -1, 1)
            dot_products = np.bincount(
                self.owners, topic_sum[self.places] * self.values
            )
            norm = np.sqrt((topic_sum**2).sum())
            updated_norms = np.sqrt(
                np.maximum(norm**2 + 2 * sign * dot_products + 1, 0)
            )
            gains.append(sign * (updated_norms - norm))
        return np.argmax(gains, axis=0)[self.owners]

    def sums(self, assignments: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum the entries by topic and bucket as fixed-point integers."""
        sums = np.zeros(shape[0] * shape[1], np.int64)
        quantized = np.ceil(self.values / _SUM_PRECISION).astype(np.int64)
        np.add.at(sums, assignments * shape[1] + self.places, quantized)
        return sums.reshape(shape)


def train(projects: DataFrame, topic_count: int = TOPIC_COUNT) -> TopicModel:
    """Fit a topic model to the projects. Topics with no assigned projects stay empty."""
    corpus = checkpoint(
        _with_hash_buckets(projects.select(*TEXT_COLUMNS)).select("words", "buckets")
    )
    docs = corpus.select("buckets").where(F.size("buckets") > 0)
    doc_freqs = (
        docs.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    buckets, doc_freqs = (
        column.to_numpy() for column in doc_freqs.toArrow().sort_by("bucket").columns
    )
    idf = np.log((docs.count() + 1) / doc_freqs)
    model = TopicModel(buckets, idf, np.zeros((topic_count, len(buckets))))
    model = replace(model, centres=_init_centroids(model, docs))
    for _ in range(NUM_ITERATIONS):
        previous_centroids = model.centres
        model = replace(model, centres=_update_centroids(model, docs))
        if np.array_equal(previous_centroids, model.centres):
            break
    return replace(model, labels=_build_topic_labels(model, corpus))


def score(model: TopicModel, projects: DataFrame) -> DataFrame:
    """Add each project's `topic_no` and `topic_words`; 0 and an empty string if it has no topic."""
    return (
        _with_hash_buckets(projects)
        .select(*projects.columns, model.topic_no("buckets").alias("topic_no"))
        .withColumn("topic_words", F.lit(["", *model.labels])[F.col("topic_no")])
    )


def _with_hash_buckets(projects: DataFrame) -> DataFrame:
    buckets = F.transform(
        "words", lambda word: F.pmod(F.hash(word), F.lit(WORD_BUCKETS))
    )
    docs = with_words(projects).withColumn("words", F.array_distinct("words"))
    return docs.withColumn("buckets", F.sort_array(F.array_distinct(buckets)))


def _normalize_rows(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)


def _init_centroids(model: TopicModel, docs: DataFrame) -> np.ndarray:
    """Cluster a sample with random restarts and return the centroids of the most cohesive trial."""
    sample = (
        docs.distinct()
        .orderBy(F.xxhash64("buckets"), "buckets")
        .limit(_INIT_SAMPLE_SIZE)
    )
    vectors = model.vectors(sample.toArrow()["buckets"].combine_chunks())
    shape = model.centres.shape

    def run_trial(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        assignments = rng.integers(shape[0], size=_INIT_SAMPLE_SIZE)[vectors.owners]
        for _ in range(_INIT_ITERATIONS):
            # Reassign a random subset; updating all at once makes similar documents oscillate.
            update_mask = rng.random(_INIT_SAMPLE_SIZE) < 2 / 3
            assignments = np.where(
                update_mask[vectors.owners],
                vectors.regrouped(assignments, shape),
                assignments,
            )
        return vectors.sums(assignments, shape)

    trials = map(run_trial, range(_INIT_TRIALS))
    return _normalize_rows(
        max(trials, key=lambda sums: np.linalg.norm(sums, axis=1).sum())
    )


def _update_centroids(model: TopicModel, docs: DataFrame) -> np.ndarray:
    """Assign each document to its nearest centroid and recompute the centroids."""
    shape = model.centres.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            vectors = model.vectors(batch["buckets"])
            sums += vectors.sums(vectors.nearest(model.centres), shape)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "units": sums[sums != 0]})

    cell_sums = (
        docs.mapInArrow(compute_partial_sums, "cell long, units long")
        .groupBy("cell")
        .sum("units")
    )
    sums = np.zeros(shape, np.int64)
    sums.put(*(column.to_numpy() for column in cell_sums.toArrow().columns))
    return _normalize_rows(sums)


def _build_topic_labels(model: TopicModel, corpus: DataFrame) -> tuple[str, ...]:
    """Label each topic with words that are frequent in its projects and rare in other topics."""
    word_counts = (
        corpus.withColumn("topic_no", model.topic_no("buckets"))
        .select("topic_no", F.explode("words").alias("word"))
        .groupBy("topic_no", "word")
        .count()
    )
    topic_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic_no").orderBy(F.desc("typical"), "word")
    top_words = (
        word_counts.withColumn("typical", F.col("count") * topic_share**2)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= WORDS_PER_LABEL)
    )
    rows = sorted(top_words.select("place", "topic_no", "word").collect())
    topic_ids = range(1, len(model.centres) + 1)
    return tuple(
        ", ".join(word for _, word_topic, word in rows if word_topic == topic_id)
        for topic_id in topic_ids
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute cluster purity: the share of projects that have their topic's most common sector.

    Sector is not a feature, so purity well above chance indicates that the topics are meaningful.
    """
    topic_counts = (
        filter_not_null(predictions, "sector_name")
        .groupBy("topic_no", "sector_name")
        .count()
        .groupBy("topic_no")
        .agg(F.max("count").alias("agreeing"), F.sum("count").alias("projects"))
    )
    return topic_counts.agg(
        sum_counts("projects").alias("rows_with_sector"),
        ratio(F.sum("agreeing"), F.sum("projects")).alias("sector_purity"),
    )


def publish(projects: DataFrame, output_dir: str) -> Release:
    """Train a topic model, score the projects, and publish the model, predictions and evaluation."""
    model = train(projects)
    predictions = score(model, projects).select(
        "chf_project_code", FUND_ID, "sector_name", "budget", "topic_no", "topic_words"
    )
    centroid_cols = {
        f"theme_{topic_id}": centroid
        for topic_id, centroid in enumerate(model.centres, 1)
    }
    model_table = pa.table(
        {"bucket": model.buckets, "weight": model.weights, **centroid_cols}
    )
    with publishing(projects.sparkSession, output_dir) as draft:
        draft.write_all(
            {
                CENTROIDS: draft.spark.createDataFrame(model_table),
                PREDICTIONS: predictions,
            }
        )
        draft.write(EVALUATION, evaluate(draft.table(PREDICTIONS)))
        draft.details["labels"] = model.labels
    return draft


def load(release: Release) -> TopicModel:
    """Load a published topic model for scoring new projects."""
    model_table = release.table(CENTROIDS).toArrow().sort_by("bucket")
    buckets, weights, *centroids = (column.to_numpy() for column in model_table.columns)
    return TopicModel(
        buckets, weights, np.array(centroids), tuple(release.details["labels"])
    )


def topics_by_fund(predictions: DataFrame) -> DataFrame:
    """Aggregate projects by fund and topic, with each topic's share of the fund's budget."""
    fund_budget = F.sum("total_budget").over(Window.partitionBy(FUND_ID))
    return (
        predictions.groupBy(FUND_ID, "topic_no", "topic_words")
        .agg(F.count("*").alias("project_rows"), total("budget").alias("total_budget"))
        .withColumn("budget_share", ratio("total_budget", fund_budget))
    )
