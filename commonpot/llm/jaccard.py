"""Exact Jaccard self-join over word shingles, using adaptive multi-match prefix filtering.

Documents with identical shingle sets are deduplicated into one node. Two nodes become a candidate
pair when they share enough prefix tokens (see `shingles`), and candidates are verified against
their full sets. Shingles are compared as 64-bit hashes.

Finding connected components does not require every edge. Nodes in a long posting list are first
verified against the list's most central node, and nodes connected this way are not compared again.
Verification also skips candidates that a node is already connected to. A large cluster of
near-duplicates therefore yields only a few edges per member, while every pair that could merge two
groups is still checked.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commonpot.llm.arrays import to_list_array
from commonpot.llm.frames import (
    NULL_ID_SENTINEL,
    Scratch,
    skew_aware_join,
    min_shuffle_partitions,
    row_key,
    materialize,
    sanitize_text,
    drop_by_row_key,
)
from commonpot.llm.shingles import (
    compute_adaptive_prefixes,
    estimate_shard_count,
    build_shingle_sets,
)
from commonpot.llm.words import iter_text_blocks
from commonpot.operators.graphs import with_connected_component
from commonpot.operators.scaling import broadcast_if_small

_EDGE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("partner", pa.int64()), ("similarity", pa.float64())]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and performance settings. Only `width` and `threshold` affect results.

    Attributes:
        width: Number of words per shingle. Words are split on whitespace and ASCII-lowercased.
        threshold: Minimum Jaccard similarity for a match, interpreted as an exact decimal.
        max_matches: Upper bound on the number of shared prefix tokens a set can require.
        crowded_from: Minimum length at which a posting list is first verified against its centre.
        list_piece: Chunk size used to split a long posting list across tasks.
        shard_shingles: Approximate number of shingles per task.
    """

    width: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    crowded_from: int = 24
    list_piece: int = 1024
    shard_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.max_matches) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], the width and matches from 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each row with the smallest ID in its connected component of near-duplicates.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` and `representative_id`
    (the smallest ID with an identical shingle set). A text shorter than the shingle width forms a
    single shingle; null or blank text has no shingles and matches nothing. Rows with null or
    duplicate IDs are matched on their own text like any other row. A group's ID is null only if all
    of its rows have null IDs.
    """
    return _assign_groups(docs, similarity).select(
        _extract_doc_id("row").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        _extract_doc_id("leader").alias("component_id"),
        _extract_doc_id("representative").alias("representative_id"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct sets as `doc_id` < `other_id`, with their `similarity`.

    Each ID is the representative of a shingle set; `find_near_duplicate_groups` maps documents to
    their representatives. The number of pairs is quadratic in the size of a cluster of mutually
    similar texts, so prefer groups where possible.
    """
    with _open_self_join(docs, similarity) as join:
        singleton_cluster = F.struct(
            F.lit(1).alias("size"), F.col("node").alias("centre")
        )
        edges = join.links(
            join.postings.withColumn("family", singleton_cluster), all_links=True
        )
        doc_ids = join.nodes.select("node", _extract_doc_id("representative"))
        edges_with_ids = edges.join(doc_ids.toDF("node", "one"), "node").join(
            doc_ids.toDF("partner", "other"), "partner"
        )
        ids = F.sort_array(F.array("one", "other"))
        pairs = edges_with_ids.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )
        return materialize(pairs)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate each group to one row with the smallest ID. Rows without words are all kept."""
    groups = _assign_groups(docs, similarity).where(F.col("size") > 0)
    is_leader = F.col("row") == F.col("leader")
    duplicate_keys = materialize(
        groups.where(is_leader)
        .groupBy("row")
        .count()
        .where(F.col("count") > 1)
        .select("row")
    )
    unique_docs = drop_by_row_key(
        docs, groups.where(~is_leader).select("row").union(duplicate_keys)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated_leaders = (
        docs.select(row_key(), F.struct("*").alias("document"))
        .join(broadcast_if_small(duplicate_keys), "row")
        .groupBy("row")
        .agg(F.min_by("document", F.to_json("document")).alias("document"))
    )
    return unique_docs.union(deduplicated_leaders.select("document.*"))


def _extract_doc_id(key_col: str) -> Column:
    return F.nullif(F.col(f"{key_col}.id"), F.lit(NULL_ID_SENTINEL))


def _min_row_key(key_col: str) -> Column:
    """Aggregate to the row key with the smallest ID, ordering null IDs last."""
    return F.min_by(
        key_col, F.struct(F.col(f"{key_col}.id") == NULL_ID_SENTINEL, key_col)
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each `row` key with its set `size`, set `representative` and group `leader`."""
    with _open_self_join(docs, similarity) as join:
        scratch = join.scratch
        star_edges = scratch.store(join.links_to_centres())
        edges = star_edges.union(join.links(join.with_families(star_edges))).select(
            "node", "partner"
        )
        nodes = join.nodes.select("node", "digest", "copies", "representative")
        nodes = scratch.store(
            with_connected_component(nodes, "node", edges, "component")
        )
        leaders = scratch.store(
            nodes.groupBy("component").agg(
                _min_row_key("representative").alias("leader"),
                F.count("*").alias("nodes"),
            )
        )
        labels = skew_aware_join(nodes, leaders, "component", "nodes")
        labels = scratch.store(
            labels.select("digest", "copies", "representative", "leader")
        )
        rows = join.rows.select("row", "size", "digest")
        labeled = skew_aware_join(
            rows.where(F.col("size") > 0), labels, "digest", "copies", "left"
        )
        rows = labeled.unionByName(
            rows.where(F.col("size") == 0), allowMissingColumns=True
        )
        label_cols = (
            F.coalesce(name, "row").alias(name) for name in ("representative", "leader")
        )
        return materialize(rows.select("row", "size", *label_cols))


@contextmanager
def _open_self_join(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator["_SelfJoin"]:
    """Yield a self-join backed by temporary tables, with at least one shuffle partition per shard."""
    spark = docs.sparkSession
    num_shards = estimate_shard_count(docs, similarity.shard_shingles)
    with Scratch(spark) as scratch, min_shuffle_partitions(spark, num_shards):
        yield _SelfJoin.of(docs, similarity, num_shards, scratch)


@dataclass(frozen=True)
class _SelfJoin:
    """Materialized intermediate tables for one self-join.

    Attributes:
        rows: Shingle set metadata for each document, from `compute_adaptive_prefixes`.
        nodes: Distinct sets with a non-empty prefix, which includes every set that has duplicates.
        postings: One row per node and prefix token shared with another node, with the `length` and
            `centre` entry of the token's posting list.
        contents: The full `shingles` set of each node that has postings.
        blocks: Number of hash buckets for those nodes, each small enough for one task.
    """

    similarity: SimilarityConfig
    scratch: Scratch
    rows: DataFrame
    nodes: DataFrame
    postings: DataFrame
    contents: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        similarity: SimilarityConfig,
        num_shards: int,
        scratch: Scratch,
    ) -> "_SelfJoin":
        width = similarity.width
        shingles_per_shard = similarity.shard_shingles
        rows = compute_adaptive_prefixes(
            docs, width, similarity.ratio, similarity.max_matches, num_shards, scratch
        )
        nodes = scratch.store(
            rows.where(F.size("prefix") > 0)
            .groupBy("digest", "size", "matches", "skipped", "prefix")
            .agg(
                F.count("*").alias("copies"),
                _min_row_key("row").alias("representative"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        postings = scratch.store(_build_shared_postings(nodes, scratch))
        candidate_nodes = scratch.store(
            nodes.select("node", "size", F.col("representative").alias("row")).join(
                postings.select("node").distinct(), "node"
            )
        )
        shingle_sets = scratch.store(
            _load_shingle_sets(docs, candidate_nodes.drop("size"), width)
        )
        total_shingles = candidate_nodes.agg(F.sum("size")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(parallelism, math.ceil(total_shingles / shingles_per_shard))
        return cls(similarity, scratch, rows, nodes, postings, shingle_sets, num_blocks)

    def links_to_centres(self) -> DataFrame:
        """Return verified edges from the nodes in each long posting list to the list's centre."""
        hot_postings = self.postings.where(
            (F.col("length") >= self.similarity.crowded_from)
            & (F.col("node") != F.col("centre.node"))
            & self._is_early_match(F.col("entry"), F.col("centre"))
        )
        candidates = hot_postings.groupBy("node", self._block_of("centre.node"))
        return self._verified(
            candidates.agg(F.collect_set("centre.node").alias("partners"))
        )

    def with_families(self, star_edges: DataFrame) -> DataFrame:
        """Add a `family` struct (size, centre) identifying each posting's known connected cluster."""
        edges = star_edges.select("node", "partner").union(
            star_edges.select("partner", "partner")
        )
        members = self.scratch.store(
            edges.groupBy("node").agg(F.min("partner").alias("head"))
        )
        cluster_sizes = self.scratch.store(members.groupBy("head").count())
        cluster = F.struct(
            F.coalesce("count", F.lit(0)).alias("size"),
            F.coalesce("head", "node").alias("centre"),
        )
        members_with_sizes = skew_aware_join(members, cluster_sizes, "head", "count")
        joined = self.postings.join(members_with_sizes, "node", "left")
        return self.scratch.store(
            joined.select("token", "length", "node", "entry", cluster.alias("family"))
        )

    def links(self, postings: DataFrame, all_links: bool = False) -> DataFrame:
        """Find edges between clusters, probing from the smaller cluster to the larger.

        Returns every edge if `all_links` is set, otherwise enough to preserve connectivity.
        """
        n_chunks = F.least(
            F.ceil(F.col("length") / self.similarity.list_piece), F.lit(self.blocks)
        )
        cross_cluster_tokens = self.scratch.store(
            postings.groupBy("token", "length")
            .agg(F.max("family").alias("largest"), F.min("family").alias("smallest"))
            .where(F.col("largest") != F.col("smallest"))
            .drop("smallest")
        )
        postings = skew_aware_join(
            postings.drop("length"), cross_cluster_tokens, "token", "length"
        )
        inverted_index = (
            postings.withColumn("block", self._block_of("node"))
            .groupBy("token", (F.col("block") % n_chunks).alias("piece"), "block")
            .agg(F.collect_list(F.struct("entry.*", "family")).alias("entries"))
        )
        probes = postings.where(F.col("family") < F.col("largest")).withColumn(
            "piece", F.explode(F.sequence(F.lit(0), n_chunks - 1))
        )

        def is_match(other: Column) -> Column:
            return self._is_early_match(F.col("entry"), other) & (
                F.col("family") < other["family"]
            )

        def with_required_matches(other: Column) -> Column:
            required_matches = F.least(other["matches"], F.col("entry.matches")).cast(
                "int"
            )
            return F.struct(
                other["node"].alias("node"), required_matches.alias("demand")
            )

        def has_required_matches(match: Column, index: Column) -> Column:
            return F.get("met", index + match["demand"] - 1)["node"] == match["node"]

        matches = F.transform(F.filter("entries", is_match), with_required_matches)
        candidates = (
            probes.join(inverted_index, ["token", "piece"])
            .groupBy("node", "block")
            .agg(F.sort_array(F.flatten(F.collect_list(matches))).alias("met"))
            .withColumn(
                "partners",
                F.array_distinct(F.filter("met", has_required_matches)["node"]),
            )
        )
        return self._verified(
            candidates.drop("met").where(F.size("partners") > 0), all_links
        )

    def _block_of(self, node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(self.blocks)).alias("block")

    def _is_early_match(self, left: Column, right: Column) -> Column:
        """Check whether a shared token can be among the first matches two similar sets require.

        This is a positional filter: from this token on, both sets must have enough tokens left to
        reach the minimum overlap for their sizes.
        """
        numerator, denominator = self.similarity.ratio.as_integer_ratio()
        max_prior = F.least(left["matches"], right["matches"]) - 1
        max_overlap = F.least(
            left["size"],
            right["size"],
            F.least(left["rest"], right["rest"]) + max_prior,
        )
        return max_overlap * (numerator + denominator) >= numerator * (
            left["size"] + right["size"]
        )

    def _verified(self, candidates: DataFrame, all_links: bool = False) -> DataFrame:
        """Verify each `node` against its candidate `partners`, which all belong to one `block`.

        Each task caches a block's sets and streams the probe sets against them, so a set is
        shuffled once per block rather than once per pair.
        """
        build_side = self.contents.withColumn("block", self._block_of("node"))
        combined = build_side.unionByName(
            candidates.join(self.contents, "node"), allowMissingColumns=True
        )
        sorted_rows = combined.repartition("block").sortWithinPartitions(
            "block", F.col("partners").isNotNull()
        )
        threshold = self.similarity.ratio

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _verify_candidates(batches, threshold, all_links)

        return sorted_rows.mapInArrow(
            verify_partition, "node long, partner long, similarity double"
        )


def _build_shared_postings(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Build postings for prefix tokens shared by multiple nodes.

    `rest` is the number of tokens in the set from the current token onward.
    """
    tokens = nodes.select("*", F.posexplode("prefix").alias("at", "token"))
    remaining = F.col("size") - F.col("skipped") - F.col("at")
    entries = tokens.select(
        "token",
        "node",
        F.struct("node", "size", "matches", remaining.alias("rest")).alias("entry"),
    )
    # The centre is the node with the fewest rarer tokens, as it has the least to distinguish it.
    num_rarer = F.col("entry.size") - F.col("entry.rest")
    token_stats = entries.groupBy("token").agg(
        F.count("*").alias("length"),
        F.min_by("entry", F.struct(num_rarer, "node")).alias("centre"),
    )
    shared_tokens = scratch.store(token_stats.where(F.col("length") > 1))
    return skew_aware_join(entries, shared_tokens, "token", "length")


def _load_shingle_sets(
    docs: DataFrame, candidate_nodes: DataFrame, width: int
) -> DataFrame:
    """Build each candidate node's full shingle set from its text, sorted in ascending order."""

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, indices, offsets = build_shingle_sets(block["text"], width)
            shingle_sets = to_list_array(offsets, shingles[indices])
            yield pa.record_batch({"node": block["node"], "shingles": shingle_sets})

    node_texts = docs.select(row_key(), sanitize_text()).join(
        broadcast_if_small(candidate_nodes), "row"
    )
    return (
        node_texts.drop("row")
        .distinct()
        .mapInArrow(build_sets, "node long, shingles array<long>")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, all_links: bool
) -> Iterator[pa.RecordBatch]:
    current_block, cache = None, None
    for batch in batches:
        edges = []
        for block, node, shingles, partners in zip(
            batch["block"].to_pylist(),
            batch["node"].to_pylist(),
            batch["shingles"],
            batch["partners"],
        ):
            if block != current_block:
                current_block = block
                cache = _CachedBlock(threshold, all_links)
            if partners.is_valid:
                candidates = partners.values.to_numpy().tolist()
                edges += cache.links(node, shingles.values.to_numpy(), candidates)
            else:
                cache.sets[node] = shingles.values.to_numpy()
        if edges:
            yield pa.record_batch(list(zip(*edges)), _EDGE_SCHEMA)


class _CachedBlock:
    """A block's shingle sets by node, with union-find connectivity unless `all_links` is set."""

    def __init__(self, threshold: Fraction, all_links: bool) -> None:
        self.sets: dict[int, np.ndarray] = {}
        self._ratio = threshold
        self._all_links = all_links
        self._parents: dict[int, int] = {}

    def links(
        self, node: int, probe: np.ndarray, candidates: list[int]
    ) -> Iterator[tuple]:
        """Yield edges to similar candidates, skipping connected ones unless `all_links` is set."""
        connected_root = None
        for candidate in candidates:
            if (root := self._root(candidate)) == connected_root:
                continue
            cached = self.sets[candidate]
            overlap = np.count_nonzero(
                probe.take(probe.searchsorted(cached), mode="clip") == cached
            )
            union_size = len(probe) + len(cached) - overlap
            if overlap * self._ratio.denominator >= union_size * self._ratio.numerator:
                yield node, candidate, overlap / union_size
                if connected_root is not None:
                    self._parents[root] = connected_root
                elif not self._all_links:
                    connected_root = root

    def _root(self, node: int) -> int:
        while (parent := self._parents.get(node)) is not None:
            self._parents[node] = self._parents.get(parent, parent)
            node = self._parents[node]
        return node
