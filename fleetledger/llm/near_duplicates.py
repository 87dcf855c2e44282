"""Near-duplicate detection by weighted MinHash over TF-IDF shingles.

1. Collapse exact duplicates into one node, identified by their smallest id.
2. Prune texts whose fraction of weight shared with the rest of the corpus is below the threshold; they cannot match.
3. Compute MinHash signatures for the rest and band them into LSH buckets. Verify each member against its bucket leader.
4. In buckets that still span several classes, verify the texts outside the largest class against all members.
   Skip texts whose shared weight is too low to match even the bucket's lowest-weight member.

This yields the same classes as verifying every pair in every bucket, but a cluster of close duplicates costs only
one comparison per text. Comparisons run in tiles of bounded size and emit only edges that merge classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import as_objects
from fleetledger.llm.components import connected_components
from fleetledger.llm.counting import Routes
from fleetledger.llm.documents import (
    document_key,
    deduplicate_by_key,
    materialize,
    build_and_materialize,
    unique_column_name,
    join_on_doc_key,
)
from fleetledger.llm.shingles import text_digest, build_weighted_sets
from fleetledger.llm.skew import with_group_aggregates
from fleetledger.llm.tasks import chunk_slices, map_batches
from fleetledger.llm.weighted_minhash import (
    band_keys,
    consistent_samples,
    weighted_intersections,
)
from fleetledger.operators.joins import lookup_join, wide_lookup_join
from fleetledger.session import shuffle_partitions

# Weights are stored as float32, so a similarity within this tolerance of the threshold counts as a match.
_ROUNDING_TOLERANCE = 1e-7
# Per-row overhead in a tile, in bytes, excluding the shingles.
_ROW_BYTES = 4096
# Average size of a word plus a space; used only for task sizing.
_TEXT_BYTES_PER_SHINGLE = 6
_SIGNATURE_SCHEMA = """
    weight double, shared_weight double, shingles binary, weights binary, rarity double, node long, buckets array<long>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. A shingle's weight is its count times its IDF, which ranges from ``idf_floor`` to 1.
    Without a floor, a heavily duplicated text would have negligible weight relative to its edits, and the largest
    clusters would be missed. The default banding finds a pair with similarity 0.8 with probability 0.9999.
    Each task compares blocks of about ``block_bytes``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 24
    band_samples: int = 5
    block_bytes: int = 2 << 20

    def is_reached(
        self, intersection: np.ndarray | Column, total_weight: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether two sets with this weighted intersection and combined weight meet the threshold."""
        return intersection >= (self.threshold - _ROUNDING_TOLERANCE) * (
            total_weight - intersection
        )


def _compute_signatures(
    weighted_sets: DataFrame, doc_digests: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per ``node``, with its weighted shingle set and its LSH keys in ``buckets``."""

    def bucket_keys(
        digest: bytes,
        weight: float,
        shared_weight: float,
        shingles: bytes,
        weights: bytes,
    ) -> np.ndarray:
        elements = np.frombuffer(shingles, np.uint64)
        weights = np.frombuffer(weights, np.float32)
        # Shingles unique to this text can't match, so represent them as one element with their total weight.
        if weight > shared_weight:
            elements = np.append(elements, np.frombuffer(digest, np.uint64, 1))
            weights = np.append(weights, weight - shared_weight)
        samples = consistent_samples(
            elements, weights, similarity.bands * similarity.band_samples
        )
        return band_keys(samples, similarity.bands)

    def add_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["shingles"])
        ):
            yield [
                *chunk.columns[1:],
                list(map(bucket_keys, *map(as_objects, chunk.columns[:5]))),
            ]

    nodes = (
        doc_digests.groupBy("digest")
        .agg(F.min("doc_key.doc_id").cast("long").alias("node"))
        .dropna()
    )
    # Force a sort-merge join: near-duplicate sets compress so well that Spark would wrongly broadcast them.
    node_sets = (
        weighted_sets.dropDuplicates(["digest"]).hint("merge").join(nodes, "digest")
    )
    projected = node_sets.select(
        "digest", "weight", "shared_weight", "shingles", "weights", "rarity", "node"
    )
    signatures = map_batches(projected, _SIGNATURE_SCHEMA, add_bucket_keys)
    return signatures.withColumn(
        "bytes", F.octet_length("shingles") + F.octet_length("weights") + _ROW_BYTES
    )


def _find_tile_edges(rows: list[tuple], similarity: SimilarityConfig) -> np.ndarray:
    """Compare a tile's anchors with the opposite block and return (class, lower class) edges for merged classes."""
    (
        _,
        low,
        high,
        block,
        is_anchor,
        classes,
        weight,
        shared,
        buckets,
        shingles,
        weights,
    ) = zip(*rows)
    block, is_anchor, classes, weight, shared, buckets = map(
        np.array, (block, is_anchor, classes, weight, shared, buckets)
    )
    shingles, weights = [np.frombuffer(x, np.uint64) for x in shingles], [
        np.frombuffer(x, np.float32) for x in weights
    ]
    labels = classes.copy()
    pending = np.ones(len(rows), bool)
    for anchor in np.flatnonzero(is_anchor):
        pending[anchor] = False
        eligible = (
            pending
            & (labels != labels[anchor])
            & ((block != block[anchor]) | (low[0] == high[0]))
        )
        may_match = similarity.is_reached(
            np.minimum(shared, shared[anchor]), weight + weight[anchor]
        )
        candidates = np.flatnonzero(eligible & may_match)
        candidates = candidates[(buckets[candidates] == buckets[anchor]).any(axis=1)]
        if len(candidates):
            overlap = weighted_intersections(
                shingles[anchor],
                weights[anchor],
                [shingles[x] for x in candidates],
                [weights[x] for x in candidates],
            )
            matched = labels[
                [
                    anchor,
                    *candidates[
                        similarity.is_reached(
                            overlap, weight[candidates] + weight[anchor]
                        )
                    ],
                ]
            ]
            labels[np.isin(labels, matched)] = matched.min()
    return np.column_stack([classes, labels])[classes != labels]


def _verify_candidates(
    groups: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Within each candidate group (``case``), compare every ``is_anchor`` node with all nodes of another ``class``.

    Each group is split into blocks, with its anchors in the first few. A tile pairs an anchor block with any block.
    """

    def block_count(size: Column) -> Column:
        return F.ceil(F.sum(size) / similarity.block_bytes).cast("int")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (
            row for batch in batches for row in zip(*map(as_objects, batch.columns))
        )
        for _, tile_rows in groupby(rows, lambda row: row[:3]):
            if len(edges := _find_tile_edges(list(tile_rows), similarity)):
                yield list(edges.T)

    is_anchor = F.col("is_anchor")
    blocks = F.col("blocks")
    anchor_blocks = F.col("anchor_blocks")
    with_block_counts = with_group_aggregates(
        materialize(groups),
        ["case"],
        "node",
        block_count(F.col("bytes")).alias("blocks"),
        block_count(F.when(is_anchor, F.col("bytes"))).alias("anchor_blocks"),
    )
    paired = with_block_counts.drop("bytes").withColumns(
        {
            "block": F.pmod(
                F.hash("node"), F.when(is_anchor, anchor_blocks).otherwise(blocks)
            ),
            "facing": F.explode(
                F.sequence(
                    F.lit(0), F.when(is_anchor, blocks).otherwise(anchor_blocks) - 1
                )
            ),
        }
    )
    tile_keys = ["case", "low", "high"]
    tiled = materialize(
        paired.withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
    )
    tiles = wide_lookup_join(tiled, signatures, ["node"]).select(
        *tile_keys,
        "block",
        "is_anchor",
        "class",
        "weight",
        "shared_weight",
        "buckets",
        "shingles",
        "weights",
    )
    partitioned = tiles.repartition(
        shuffle_partitions(groups.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys)
    return map_batches(partitioned, "one long, other long", find_edges)


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Build one candidate group per leader, containing the members of every bucket it leads."""
    is_leader = F.col("node") == F.col("leader")
    groups = members.select(
        F.col("leader").alias("case"), "node", "bytes", is_leader.alias("is_anchor")
    ).distinct()
    return groups.withColumn("class", F.col("node"))


def _build_unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Group multi-class buckets by their largest class, marking members of the other classes as anchors."""
    with_roots = members.join(roots, "node", "left")
    labelled = materialize(
        with_roots.select(
            "bucket", "node", "bytes", F.coalesce("root", "node").alias("class")
        )
    )
    buckets = labelled.groupBy("bucket", "class").count().groupBy("bucket")
    largest = buckets.agg(
        F.count("*").alias("classes"),
        F.max(F.struct("count", "class"))["class"].alias("case"),
    )
    unresolved = lookup_join(
        labelled,
        materialize(largest.filter(F.col("classes") > 1).drop("classes")),
        ["bucket"],
    )
    return (
        unresolved.drop("bucket")
        .distinct()
        .withColumn("is_anchor", F.col("class") != F.col("case"))
    )


def _find_cluster_roots(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its class."""
    # The text with the most common shingles is the likeliest original, so use it as the bucket leader.
    members = with_group_aggregates(
        signatures.select(
            "node",
            "rarity",
            "bytes",
            "weight",
            "shared_weight",
            F.explode("buckets").alias("bucket"),
        ),
        ["bucket"],
        "node",
        F.min(F.struct("rarity", "node"))["node"].alias("leader"),
        F.count("*").alias("members"),
        F.min("weight").alias("lightest"),
        narrow=lambda buckets: buckets.filter(F.col("members") > 1),
    )
    may_match = similarity.is_reached(
        F.col("shared_weight"), F.col("weight") + F.col("lightest")
    )
    needs_recheck = (
        (F.col("node") != F.col("leader")) & (F.col("members") > 2) & may_match
    )
    members = materialize(
        members.select(
            "bucket", "node", "bytes", "leader", needs_recheck.alias("is_open")
        )
    )
    initial_roots = connected_components(
        _verify_candidates(_build_leader_groups(members), signatures, similarity)
    )
    extra_edges = _verify_candidates(
        _build_unresolved_groups(members.filter("is_open"), initial_roots),
        signatures,
        similarity,
    )
    return connected_components(initial_roots.toDF("one", "other").union(extra_edges))


def _assign_class_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``class_id`` for each ``doc_key``."""

    def build_class_ids() -> DataFrame:
        size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
        doc_digests = materialize(
            docs.select(
                document_key().alias("doc_key"), text_digest().alias("digest"), size
            )
        )
        n_docs, text_bytes = doc_digests.agg(
            F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
        ).first()

        def build_signatures() -> DataFrame:
            width = similarity.shingle_words
            min_shared = similarity.threshold - _ROUNDING_TOLERANCE
            routes = Routes.plan(
                docs.sparkSession, text_bytes // _TEXT_BYTES_PER_SHINGLE
            )
            weighted_sets = materialize(
                build_weighted_sets(
                    docs, n_docs, routes, width, similarity.idf_floor, min_shared
                )
            )
            return _compute_signatures(weighted_sets, doc_digests, similarity)

        roots = _find_cluster_roots(
            build_and_materialize(docs.sparkSession, build_signatures), similarity
        )
        return with_group_aggregates(
            doc_digests.drop("bytes").distinct(),
            ["digest"],
            "doc_key",
            F.min("doc_key.doc_id").cast("long").alias("node"),
            narrow=lambda texts: texts.join(roots, "node", "left"),
        ).select("doc_key", F.coalesce("root", "node").alias("class_id"))

    return build_and_materialize(docs.sparkSession, build_class_ids)


def assign_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``: the smallest integer ``doc_id`` in each connected component of exact and near duplicates.

    Words are lowercased before comparison, and a text shorter than one shingle forms a single shingle. Texts
    without words match only exact duplicates; null text is treated as empty. Duplicate rows are exact duplicates,
    and each counts towards document frequencies. Different texts with the same smallest id are treated as one
    document. A text that occurs only with null ids is never compared and gets a null class. Texts are never
    truncated, empty input gives empty output, and an existing ``class_id`` column is overwritten.
    """
    return join_on_doc_key(docs, _assign_class_ids(docs, similarity), document_key())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate class (``doc_id`` equals ``class_id``) and one per text with a null class."""
    key = unique_column_name(docs, "doc_key")
    canonical = _assign_class_ids(docs, similarity).filter(
        F.col("doc_key.doc_id").eqNullSafe(F.col("class_id"))
    )
    filtered = docs.withColumn(key, document_key()).join(
        canonical.select(F.col("doc_key").alias(key)), key, "left_semi"
    )
    return deduplicate_by_key(filtered, key).drop(key)
