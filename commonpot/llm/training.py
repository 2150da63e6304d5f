"""Distributed training of linear text models by parameter mixing (McDonald, Hall and Mann, 2010).

Examples are hash-partitioned into shards of bounded size. In each pass, every shard updates the
current parameters independently and Spark averages the results. Shard assignment depends only on
the examples, so the model is unaffected by input partitioning or task retries.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import to_list_array
from commonpot.llm.frames import Scratch, texts

# Takes one shard's texts, their 0/1 labels and the current parameters; returns updated parameters.
FitFunction = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_SLICE_SCHEMA = "slice long, examples long, values array<float>"
_SLICE_LENGTH = 1 << 14


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample and its shards.

    Attributes:
        max_examples: Maximum number of labelled documents, sampled by a hash of their id. The ids
            are broadcast. The texts are not truncated and stay on the executors.
        shard_bytes: Approximate bytes of text per training task.
    """

    max_examples: int = 50_000
    shard_bytes: int = 6 << 20


@contextmanager
def sharded_examples(
    docs: DataFrame, labels: DataFrame, sample: SamplingConfig
) -> Iterator[DataFrame]:
    """Join `docs` to `labels` (doc_id, label) and yield the sampled examples with shard ids.

    The examples are materialized for the duration of the `with` block. Null ids and labels other
    than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label and the last
    text in sort order.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("double"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample.max_examples)
    )
    grouped_docs = (
        texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(grouped_docs.agg(F.max("text").alias("text")))
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        shuffle_key = F.xxhash64("doc_id", F.lit("turn"))
        shard_id = F.pmod(
            shuffle_key, F.lit(math.ceil(total_bytes / sample.shard_bytes))
        )
        yield examples.withColumns({"turn": shuffle_key, "shard": shard_id})


def run_parameter_mixing_pass(
    shards: DataFrame, fit_fn: FitFunction, params: np.ndarray
) -> np.ndarray:
    """Fit a flat parameter vector on each shard and average the results, weighted by example count.

    Returns `params` unchanged if there are no examples.
    """
    broadcast_params = shards.sparkSession.sparkContext.broadcast(params)

    def fit_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by("turn")
        labels = examples["label"].to_numpy()
        fitted = fit_fn(
            examples["text"].combine_chunks(), labels, broadcast_params.value
        ).astype(np.float32)
        starts = np.arange(0, len(fitted), _SLICE_LENGTH)
        values = to_list_array(np.append(starts, len(fitted)), fitted)
        counts = np.full(len(starts), len(labels))
        return pa.table({"slice": starts, "examples": counts, "values": values})

    def average_slices(slices: pa.Table) -> pa.Table:
        counts = slices["examples"].to_numpy()
        values = (
            slices["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(counts), -1)
        )
        # Sort first so the floating-point sum does not depend on shard arrival order.
        mean = np.sort(values * counts[:, None], axis=0).sum(axis=0) / counts.sum()
        mean = to_list_array(np.array([0, len(mean)]), mean.astype(np.float32))
        return pa.table(
            {"slice": slices["slice"][:1], "examples": [counts.sum()], "values": mean}
        )

    fitted = shards.groupBy("shard").applyInArrow(fit_shard, _SLICE_SCHEMA)
    averaged = (
        fitted.groupBy("slice")
        .applyInArrow(average_slices, _SLICE_SCHEMA)
        .toArrow()
        .sort_by("slice")
    )
    broadcast_params.unpersist()
    return (
        averaged["values"].combine_chunks().flatten().to_numpy()
        if len(averaged)
        else params
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
