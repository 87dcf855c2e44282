"""Exact top-k inner product search using block matrix multiplication.

Queries are partitioned into blocks and the corpus into shards. Each task multiplies one block by one shard and keeps
the top k per query; a tree aggregation merges the partial results. Nothing is broadcast, so both sides may be large.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.arrays import to_list_array, flatten_list_array, lengths_to_offsets
from fleetledger.llm.tasks import ship_library

# Cost is the negated score, so sorting by (cost, id) ascending gives the ranking.
_TOP_K_SCHEMA = "query_id long, shard int, best array<struct<cost: long, vec_id: long>>"
_SCORES_PER_BATCH = 4_000_000
_COMPONENT_BYTES = 8
_EXCLUDED_COST = np.iinfo(np.int64).max
_MAX_SCORE = _EXCLUDED_COST - 1


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if the vector is null or has a null, NaN or inf."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(
    table: pa.Table, id_column: str, vector_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, zero-padded to the same length."""
    values, offsets = flatten_list_array(table[vector_column].combine_chunks())
    ids = table[id_column].to_numpy()
    lengths = np.diff(offsets)
    vectors = np.zeros((len(ids), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = values.to_numpy()
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort([*vectors.T[::-1], ids])
        ids, vectors = ids[order], vectors[order]
    ids, first_indices = np.unique(ids, return_index=True)
    return ids, vectors[first_indices]


def _to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64 if inner products stay exact, otherwise to arbitrary-precision integers."""
    dim = min(queries.shape[1], vectors.shape[1])
    max_product = math.prod(
        max(int(x.max(initial=0)), -int(x.min(initial=0))) for x in (queries, vectors)
    )
    dtype = np.float64 if max_product * dim < 2**53 else object
    return queries[:, :dim].astype(dtype), vectors[:, :dim].astype(dtype)


def _lowest_k_mask(costs: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k lowest costs in each row without a full sort. Ties go to the lowest column index."""
    kth = min(k, costs.shape[1]) - 1
    cutoff = np.partition(costs, kth, axis=1)[:, [kth]]
    below, tied = costs < cutoff, costs == cutoff
    n_remaining = k - below.sum(axis=1, keepdims=True)
    return (below | tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)) & (
        costs != _EXCLUDED_COST
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> tuple[np.ndarray, pa.Array]:
    query_ids, queries = _to_padded_matrix(block, "query_id", "query")
    vec_ids, vectors = _to_padded_matrix(shard, "vec_id", "vector")
    queries, vectors = _to_exact_dtype(queries, vectors)
    results = []
    batch_size = max(1, _SCORES_PER_BATCH // len(vec_ids))
    for start in range(0, len(query_ids), batch_size):
        costs = (
            (-queries[start : start + batch_size] @ vectors.T)
            .clip(-_MAX_SCORE, _MAX_SCORE)
            .astype(np.int64)
        )
        if exclude_self:
            costs[query_ids[start : start + batch_size, None] == vec_ids] = (
                _EXCLUDED_COST
            )
        top_k_mask = _lowest_k_mask(costs, k)
        hits = pa.StructArray.from_arrays(
            [costs[top_k_mask], vec_ids[top_k_mask.nonzero()[1]]], ["cost", "vec_id"]
        )
        results.append(to_list_array(hits, lengths_to_offsets(top_k_mask.sum(axis=1))))
    return query_ids, pa.concat_arrays(results)


def _count_required_partitions(
    vectors: DataFrame, max_rows: int, max_bytes: int
) -> int:
    """Return the number of partitions needed to keep each partition's matrix within the row and byte limits."""
    n_rows, dim = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    return max(
        1,
        math.ceil(n_rows / max_rows),
        min(n_rows, math.ceil(n_rows * dim * _COMPONENT_BYTES / max_bytes)),
    )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    exclude_self: bool = False,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
    fan_in: int = 64,
    matrix_bytes: int = 64 << 20,
) -> DataFrame:
    """Return each query's top ``k`` by inner product as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id,
    and all candidates are returned if there are fewer than ``k``. ``exclude_self`` excludes the query's own id.
    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically smallest vector.
    Shorter vectors are zero-padded, and scores that overflow 64 bits saturate. Each task holds about
    ``block_rows`` queries and ``shard_rows`` vectors, or fewer if either matrix would exceed ``matrix_bytes``.
    Each merge combines up to ``fan_in`` partial results. If either input is empty, the result is empty.
    """
    if min(k, block_rows, shard_rows, matrix_bytes, fan_in - 1) < 1:
        raise ValueError(
            "k and the sizes of a tile must be positive, and fan_in at least 2"
        )
    ship_library(corpus.sparkSession)
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    queries = queries.filter(is_valid)
    corpus = corpus.filter(is_valid)
    n_blocks = _count_required_partitions(queries, block_rows, matrix_bytes)
    n_shards = _count_required_partitions(corpus, shard_rows, matrix_bytes)
    row_id = F.col("vec_id").cast("long")
    vector = F.col("vector").cast("array<long>")

    def hash_partition(n_partitions: int) -> Column:
        return F.pmod(F.hash(row_id), F.lit(n_partitions))

    def replicate(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    def search(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        ids = np.empty(0, np.int64)
        hits = pa.array(
            [], pa.list_(pa.struct({"cost": pa.int64(), "vec_id": pa.int64()}))
        )
        if block.num_rows and shard.num_rows:
            ids, hits = _search_tile(block, shard, k, exclude_self)
        return pa.table(
            {"query_id": ids, "shard": pa.repeat(tile_key[1], len(ids)), "best": hits}
        )

    left = queries.select(
        hash_partition(n_blocks), replicate(n_shards), row_id, vector
    ).toDF("block", "shard", "query_id", "query")
    right = corpus.select(
        replicate(n_blocks), hash_partition(n_shards), row_id, vector
    ).toDF("block", "shard", "vec_id", "vector")
    top_k = (
        left.groupBy("block", "shard")
        .cogroup(right.groupBy("block", "shard"))
        .applyInArrow(search, _TOP_K_SCHEMA)
    )
    merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        top_k = top_k.groupBy(
            "query_id", (F.col("shard") % n_shards).alias("shard")
        ).agg(merged_hits)
    ranked = top_k.select(
        "query_id", F.posexplode(F.sort_array("best")).alias("place", "hit")
    )
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.cost")).alias("score"),
    )
