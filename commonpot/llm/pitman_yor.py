"""Perplexity under a hierarchical Pitman-Yor language model (Teh, 2006).

In the Chinese restaurant representation, each context word has a restaurant whose customers are the
words that follow it. Each table contributes one customer to a parent restaurant shared by all
contexts, and the parent backs off to a uniform distribution over the vocabulary plus one unknown
word. Seating arrangements are sampled by blocked Gibbs sweeps over the whole corpus, and token
probabilities are averaged over the post-burn-in samples.

Bigrams and words both stay sharded, so no restaurant has to fit in a single task. Each sweep sends
word statistics to the shards that hold their bigrams, resamples the table counts of all repeated
bigrams, and aggregates those counts by word to resample the parent.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import hash64, factorize, places, sum_by_group
from commonpot.llm.bigrams import (
    BLOCK_BYTES,
    BIGRAM_DTYPE,
    REQUEST_DTYPE,
    WORD_COUNTS_DTYPE,
    ShardLayout,
    count_bigrams,
    shard_for_words,
    aggregate_bigrams,
    collect_top_bigrams,
    hash_bigrams,
    plan_shard_layout,
)
from commonpot.llm.frames import (
    NULL_ID_SENTINEL,
    Scratch,
    min_shuffle_partitions,
    materialize,
    texts,
)
from commonpot.llm.parcels import (
    PACKET_SCHEMA,
    pack_by_shard,
    filter_by_kind,
    unpack_records,
)
from commonpot.llm.seating import PitmanYorParams, sample_gamma
from commonpot.llm.words import iter_text_blocks

_TOKEN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("context", "u8"), ("word", "u8"), ("learned", "?")]
)
# Per-word table counts in excess of one per bigram, as the context and as the target word (dish).
_EXTRA_TABLES_DTYPE = np.dtype(
    [("word", "u8"), ("as_context", "i8"), ("as_dish", "i8")]
)
_METRICS = ("n_tokens", "n_known", "unigram_cost", "cost")
_SUBTOTAL_DTYPE = np.dtype([(field, "i8") for field in ("doc_id", *_METRICS)])
_WORD_STATS_SCHEMA = f"{PACKET_SCHEMA}, tokens long, vocabulary long, customers long, tables long, weight double"

# Log probabilities are summed in fixed point so that results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class PitmanYorConfig:
    """Model and partitioning settings. The last three fields do not affect results.

    Attributes:
        contexts, parent: Pitman-Yor parameters for the two levels of the hierarchy.
        burn_in, samples: Number of sweeps to discard and to average, respectively.
        unigram_smoothing: Additive smoothing constant for the unigram baseline.
        shard_tokens: Approximate number of tokens per task.
        common_words, popular_pairs: Maximum number of words and bigrams replicated to every task.
    """

    contexts: PitmanYorParams = PitmanYorParams(discount=0.85, strength=5.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.6, strength=5.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    unigram_smoothing: float = 0.1
    shard_tokens: int = 2_000_000
    common_words: int = 65_536
    popular_pairs: int = 1_000_000


def score_documents(
    docs: DataFrame, train_filter: Column, settings: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train the model on the rows where `train_filter` is true, then score all rows.

    Returns per `doc_id`: `n_tokens`; `n_known`, the number of in-vocabulary tokens; `train_tokens`;
    the log10 probabilities `unigram_score` and `score`; and `perplexity`.

    Null and empty texts contain only the end token. Rows that share an ID, including null, form
    one document: each row is processed separately and their metrics are summed. With no training
    data, every token maps to the unknown word and has probability 1.
    """
    if settings.samples < 1 or settings.burn_in < 0:
        raise ValueError("at least one sweep must be sampled")
    texts_df = texts(docs, F.coalesce(train_filter, F.lit(False)).alias("learned"))
    texts_df = texts_df.withColumn(
        "doc_id", F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL))
    )
    layout = plan_shard_layout(texts_df, settings.common_words, settings.shard_tokens)
    spark = docs.sparkSession
    with Scratch(spark) as scratch, min_shuffle_partitions(spark, layout.shards):
        with Scratch(spark) as sampler_scratch:
            counts_df = sampler_scratch.store(
                count_bigrams(texts_df, layout, settings.shard_tokens // 64)
            )
            top_bigrams = collect_top_bigrams(counts_df, settings.popular_pairs)
            word_stats_df, chain = _run_gibbs_sampler(
                counts_df, _Chain(settings, layout), sampler_scratch
            )
            lookup_df = scratch.store(
                _lookup_word_stats(
                    filter_by_kind(counts_df, "mentioned"), word_stats_df, chain
                )
            )
        costs_df = materialize(
            _compute_document_costs(texts_df, lookup_df, top_bigrams, chain)
        )

    score = -F.col("cost") * _FIXED_POINT_UNIT
    return costs_df.select(
        F.nullif("doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc_id"),
        "n_tokens",
        "n_known",
        F.lit(chain.parents[-1].tokens).cast("long").alias("train_tokens"),
        (-F.col("unigram_cost") * _FIXED_POINT_UNIT).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _ParentStats:
    """Totals for the training corpus and for the parent restaurant after one sweep."""

    tokens: int
    vocabulary: int
    customers: int
    tables: int
    weight: float

    @property
    def base(self) -> float:
        return 1 / (self.vocabulary + 1)


@dataclass(frozen=True)
class _Chain:
    """Global Gibbs sampler state shared with every task. Sweep 0 is the initial seating.

    The remaining state is one record per word. Its `seatings` field holds three counts for each
    sweep needed for scoring: the tables in the word's context restaurant, and the word's customers
    and tables in the parent. Per-bigram table counts are redrawn from these on demand.
    """

    settings: PitmanYorConfig
    layout: ShardLayout
    parents: tuple[_ParentStats, ...] = ()

    @property
    def sweep(self) -> int:
        return len(self.parents) - 1

    def advanced(self, word_stats_df: DataFrame) -> "_Chain":
        sums = (
            word_stats_df.groupBy()
            .sum("tokens", "vocabulary", "customers", "tables", "weight")
            .first()
        )
        return replace(
            self, parents=(*self.parents, _ParentStats(*(value or 0 for value in sums)))
        )

    def word_layout(self, sweep: int) -> np.dtype:
        num_retained = max(1, sweep - self.settings.burn_in + 1)
        return np.dtype(
            [*WORD_COUNTS_DTYPE.descr, ("seatings", "i8", (num_retained, 3))]
        )

    def words_in(self, packets: pa.Table) -> np.ndarray:
        return unpack_records(packets, "words", self.word_layout(self.sweep))

    def seating(self, word_stats: np.ndarray, sweep: int) -> np.ndarray:
        return np.ascontiguousarray(word_stats["seatings"][:, sweep - self.sweep - 1].T)

    def keys(self, codes: np.ndarray | None, sweep: int, draw_type: str) -> np.ndarray:
        """Derive an RNG key per word for a draw type, or one for the parent if `codes` is None."""
        hashes = np.zeros(1, np.uint64) if codes is None else self.layout.hashes(codes)
        salt = 4 * sweep + ("appetite", "weight", "pair tables", "parent tables").index(
            draw_type
        )
        return hash64(hash64(hashes, self.settings.seed), salt)

    def draw_pair_tables(
        self,
        word_stats: np.ndarray,
        context_idx: np.ndarray,
        word_idx: np.ndarray,
        counts: np.ndarray,
        sweep: int,
    ) -> np.ndarray:
        """Sample table counts for bigrams (indices into `word_stats`) given the previous sweep."""
        parent_params = self.settings.parent
        parent = self.parents[sweep - 1]
        codes = word_stats["word"]
        context_tables, customers, tables = self.seating(word_stats, sweep - 1)
        weights = parent_params.draw_weight(
            customers, tables, self.keys(codes, sweep - 1, "weight")
        )
        # Spread the parent's unallocated mass uniformly over the words, matching its expectation.
        free_mass = sample_gamma(
            parent_params.free_weight(np.array([parent.tables])),
            self.keys(None, sweep - 1, "weight"),
        )
        parent_probs = (weights + free_mass * parent.base) / (parent.weight + free_mass)
        context_params = self.settings.contexts
        context_rates = context_params.draw_appetite(
            context_tables, self.keys(codes, sweep, "appetite")
        )
        rng_keys = self.keys(codes, sweep, "pair tables")
        rates = context_rates[context_idx] * parent_probs[word_idx]
        return context_params.draw_tables(
            counts, rates, hash_bigrams(rng_keys[context_idx], rng_keys[word_idx])
        )

    def draw_parent_tables(
        self, codes: np.ndarray, customers: np.ndarray
    ) -> np.ndarray:
        """Sample the parent's table counts for the next sweep, given its customer counts."""
        parent_params = self.settings.parent
        parent = self.parents[-1]
        sweep = self.sweep + 1
        rng_key = self.keys(None, sweep, "appetite")
        parent_rate = parent_params.draw_appetite(np.array([parent.tables]), rng_key)
        rates = np.repeat(parent_rate * parent.base, len(codes))
        return parent_params.draw_tables(
            customers, rates, self.keys(codes, sweep, "parent tables")
        )

    def next_words(
        self, shard: int, seatings: np.ndarray, **counts: np.ndarray
    ) -> pa.Table:
        """Pack a shard's word statistics after the next sweep, with partial parent totals."""
        dtype = self.word_layout(self.sweep + 1)
        retained_seatings = seatings[:, -dtype["seatings"].shape[0] :]
        packet = pack_by_shard(
            "words", dtype, shard, seatings=retained_seatings, **counts
        )
        _, customers, tables = seatings[:, -1].T
        rng_keys = self.keys(counts["word"], self.sweep + 1, "weight")
        for name, values in {
            "tokens": counts["count"],
            "vocabulary": counts["count"] > 0,
            "customers": customers,
            "tables": tables,
            "weight": self.settings.parent.draw_weight(customers, tables, rng_keys),
        }.items():
            packet = packet.append_column(name, [[values.sum()]])
        return packet

    def predict(
        self,
        word_stats: np.ndarray,
        context_idx: np.ndarray,
        word_idx: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Average the predictive probabilities of bigrams over the post-burn-in sweeps."""
        repeated_idx = np.flatnonzero(counts > 1)
        unique_idx, inverse = factorize(
            np.concatenate([context_idx[repeated_idx], word_idx[repeated_idx]])
        )
        resample_args = (
            word_stats[unique_idx],
            *np.split(inverse, 2),
            counts[repeated_idx],
        )
        tables = np.minimum(counts, 1)
        context_counts = word_stats["count"][context_idx]
        prob_sum = np.zeros(len(counts))
        for sweep in range(self.settings.burn_in + 1, self.sweep + 1):
            tables[repeated_idx] = self.draw_pair_tables(*resample_args, sweep)
            context_tables, *parent_counts = self.seating(word_stats, sweep)
            parent = self.parents[sweep]
            backoff = self.settings.parent.predict(
                parent_counts, (parent.customers, parent.tables), parent.base
            )
            prob_sum += self.settings.contexts.predict(
                (counts, tables),
                (context_counts, context_tables[context_idx]),
                backoff[word_idx],
            )
        return prob_sum / self.settings.samples


def _run_gibbs_sampler(
    counts_df: DataFrame, chain: _Chain, scratch: Scratch
) -> tuple[DataFrame, _Chain]:
    """Initialise the seating, run all sweeps, and return the word statistics and the chain."""
    word_stats_df = scratch.store(_initialize_seating(counts_df, chain))
    chain = chain.advanced(word_stats_df)
    for _ in range(chain.settings.burn_in + chain.settings.samples):
        word_stats_df = scratch.store(_run_gibbs_sweep(counts_df, word_stats_df, chain))
        chain = chain.advanced(word_stats_df)
    return word_stats_df, chain


def _initialize_seating(counts_df: DataFrame, chain: _Chain) -> DataFrame:
    """Start each restaurant with one table per distinct word, as Kneser-Ney smoothing assumes."""

    def initialize_shard(packets: pa.Table) -> pa.Table:
        partials = unpack_records(packets, "counts", WORD_COUNTS_DTYPE)
        codes, word_idx = np.unique(partials["word"], return_inverse=True)
        counts = {
            name: sum_by_group(word_idx, partials[name], len(codes))
            for name in WORD_COUNTS_DTYPE.names[1:]
        }
        seating = np.stack(
            [counts["followers"], counts["leaders"], counts["leaders"] > 0], axis=1
        )
        return chain.next_words(
            packets["shard"][0].as_py(), seating[:, None], word=codes, **counts
        )

    return (
        filter_by_kind(counts_df, "counts")
        .groupBy("shard")
        .applyInArrow(initialize_shard, _WORD_STATS_SCHEMA)
    )


def _lookup_word_stats(
    requests_df: DataFrame, word_stats_df: DataFrame, chain: _Chain
) -> DataFrame:
    """Look up word statistics and route them to the requesting shards."""

    def resolve_requests(packets: pa.Table) -> pa.Table:
        word_stats = chain.words_in(packets)
        requests = unpack_records(packets, "requests", REQUEST_DTYPE)
        word_idx = places(requests["word"], word_stats["word"])
        order = np.argsort(word_idx)
        responses = word_stats[word_idx[order]]
        fields = {name: responses[name] for name in responses.dtype.names}
        return pack_by_shard(
            "words", responses.dtype, requests["asker"][order], **fields
        )

    packets_df = requests_df.withColumn("kind", F.lit("requests")).union(
        word_stats_df.select(*requests_df.columns)
    )
    return packets_df.groupBy("shard").applyInArrow(resolve_requests, PACKET_SCHEMA)


def _run_gibbs_sweep(
    counts_df: DataFrame, word_stats_df: DataFrame, chain: _Chain
) -> DataFrame:
    """Run one Gibbs sweep: resample the context restaurants, then the parent."""

    def resample_contexts(packets: pa.Table) -> pa.Table:
        word_stats = chain.words_in(packets)
        bigrams = unpack_records(packets, "repeated", BIGRAM_DTYPE)
        codes = word_stats["word"]
        context_idx = places(bigrams["context"], codes)
        word_idx = places(bigrams["word"], codes)
        tables = chain.draw_pair_tables(
            word_stats, context_idx, word_idx, bigrams["learned"], chain.sweep + 1
        )
        return pack_by_shard(
            "tables",
            _EXTRA_TABLES_DTYPE,
            shard_for_words(codes, chain.layout.shards),
            word=codes,
            as_context=sum_by_group(context_idx, tables - 1, len(codes)),
            as_dish=sum_by_group(word_idx, tables - 1, len(codes)),
        )

    def resample_parent(packets: pa.Table) -> pa.Table:
        word_stats = chain.words_in(packets)
        extra_tables = unpack_records(packets, "tables", _EXTRA_TABLES_DTYPE)
        word_idx = places(extra_tables["word"], word_stats["word"])
        context_tables = word_stats["followers"] + sum_by_group(
            word_idx, extra_tables["as_context"], len(word_stats)
        )
        customers = word_stats["leaders"] + sum_by_group(
            word_idx, extra_tables["as_dish"], len(word_stats)
        )
        tables = chain.draw_parent_tables(word_stats["word"], customers)
        seating = np.stack([context_tables, customers, tables], axis=1)
        return chain.next_words(
            packets["shard"][0].as_py(),
            np.concatenate([word_stats["seatings"], seating[:, None]], axis=1),
            **{name: word_stats[name] for name in WORD_COUNTS_DTYPE.names},
        )

    lookup_df = _lookup_word_stats(
        filter_by_kind(counts_df, "needed"), word_stats_df, chain
    )
    packets_df = filter_by_kind(counts_df, "repeated").union(lookup_df)
    tables_df = packets_df.groupBy("shard").applyInArrow(
        resample_contexts, PACKET_SCHEMA
    )
    word_shards = tables_df.union(word_stats_df.select(*tables_df.columns)).groupBy(
        "shard"
    )
    return word_shards.applyInArrow(resample_parent, _WORD_STATS_SCHEMA)


def _compute_document_costs(
    texts_df: DataFrame,
    lookup_df: DataFrame,
    top_bigrams: tuple[np.ndarray, np.ndarray],
    chain: _Chain,
) -> DataFrame:
    """Score each token in its bigram's shard and sum the costs by document.

    Top bigram counts are replicated to every shard, so their tokens are salted to avoid skew.
    """
    layout, (top_keys, top_counts) = chain.layout, top_bigrams
    corpus_stats = chain.parents[-1]
    smoothing = chain.settings.unigram_smoothing

    def partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            contexts, words, row_idx = layout.pairs(block["text"])
            doc_ids = block["doc_id"].to_numpy()[row_idx]
            shards = layout.shard_of(contexts, words)
            salted_idx = np.flatnonzero(
                places(hash_bigrams(contexts, words), top_keys) >= 0
            )
            shards[salted_idx] = shard_for_words(
                doc_ids[salted_idx] ^ (salted_idx >> 10), layout.shards
            )
            is_train = block["learned"].to_numpy(zero_copy_only=False)[row_idx]
            fields = {
                "doc_id": doc_ids,
                "context": contexts,
                "word": words,
                "learned": is_train,
            }
            yield from pack_by_shard(
                "tokens", _TOKEN_DTYPE, shards, **fields
            ).to_batches()

    def score_tokens(packets: pa.Table) -> pa.Table:
        word_stats = chain.words_in(packets)
        tokens = unpack_records(packets, "tokens", _TOKEN_DTYPE)
        doc_ids, doc_idx = factorize(tokens["doc_id"])
        bigrams, bigram_idx = aggregate_bigrams(
            tokens["context"],
            tokens["word"],
            np.ones(len(tokens), bool),
            tokens["learned"],
        )
        del tokens
        counts = bigrams["learned"]
        top_idx = places(hash_bigrams(bigrams["context"], bigrams["word"]), top_keys)
        counts[top_idx >= 0] = top_counts[top_idx[top_idx >= 0]]
        context_idx, word_idx = (
            places(bigrams[name], word_stats["word"]) for name in ("context", "word")
        )
        del bigrams
        unigram_probs = (word_stats["count"] + smoothing) / (
            corpus_stats.tokens + smoothing / corpus_stats.base
        )
        metrics = {
            "n_tokens": np.ones(len(counts), bool),
            "n_known": (word_stats["count"] > 0)[word_idx],
            "unigram_cost": _to_fixed_point_cost(unigram_probs)[word_idx],
            "cost": _to_fixed_point_cost(
                chain.predict(word_stats, context_idx, word_idx, counts)
            ),
        }
        sums = {
            name: sum_by_group(doc_idx, values[bigram_idx], len(doc_ids))
            for name, values in metrics.items()
        }
        return pack_by_shard(
            "costs",
            _SUBTOTAL_DTYPE,
            shard_for_words(doc_ids, layout.shards),
            doc_id=doc_ids,
            **sums,
        )

    def sum_subtotals(packets: pa.Table) -> pa.Table:
        subtotals = unpack_records(packets, "costs", _SUBTOTAL_DTYPE)
        doc_ids, doc_idx = factorize(subtotals["doc_id"])
        sums = {
            name: sum_by_group(doc_idx, subtotals[name], len(doc_ids))
            for name in _METRICS
        }
        return pa.table({"doc_id": doc_ids, **sums})

    packets_df = texts_df.mapInArrow(partition_tokens, PACKET_SCHEMA).union(lookup_df)
    subtotals_df = packets_df.groupBy("shard").applyInArrow(score_tokens, PACKET_SCHEMA)
    schema = ", ".join(f"{name} long" for name in _SUBTOTAL_DTYPE.names)
    return subtotals_df.groupBy("shard").applyInArrow(sum_subtotals, schema)


def _to_fixed_point_cost(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) / _FIXED_POINT_UNIT).astype(np.int64)
