"""Join helpers that handle skewed keys with broadcasting and salting."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetledger.session import (
    fits_broadcast_threshold,
    materialize,
    shuffle_partitions,
)

# Minimum row count for a key to be considered hot. The session setting overrides the default.
HOT_KEY_ROWS_SETTING = "spark.fleetledger.hotKeyRows"
HOT_KEY_ROWS = 250_000
# A hot key must also reach this fraction of the mean partition size, which limits hot keys to two per partition.
HOT_PARTITION_SHARE = 0.5
# The sampling fraction is chosen so that a key at the threshold is expected to appear this many times.
_HOT_KEY_SAMPLE_HITS = 25
_MAX_SALTS_PER_PARTITION = 4
# Lower thresholds for when partitions must be balanced, as fractions of the row threshold and mean partition size.
_FINE_ROWS_SHARE = 0.01
_FINE_PARTITION_SHARE = 0.05
# Salt count multiplier that keeps each bucket near _FINE_PARTITION_SHARE even if all rows have the same key.
_FINE_PARTS = round(1 / (_FINE_PARTITION_SHARE * _MAX_SALTS_PER_PARTITION))


def broadcast_if_small(
    lookup: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it is known to fit the broadcast threshold.

    For a lookup derived from large tables, pass ``bounded_by``: a DataFrame with at least as many rows,
    whose size is checked instead.
    """
    return (
        F.broadcast(lookup)
        if fits_broadcast_threshold(lookup if bounded_by is None else bounded_by)
        else lookup
    )


def prefilter_lookup(lookup: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large lookup to a small set of distinct ``keys`` with a broadcast semi join, to reduce the shuffle."""
    if fits_broadcast_threshold(lookup) or not fits_broadcast_threshold(keys):
        return lookup
    return lookup.join(F.broadcast(keys), keys.columns, "left_semi")


class HotKeySampler:
    """Detect hot keys for one or more sets of key columns from a single, lazily computed sample of ``rows``.

    Sampling only affects how work is distributed, never the result.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self._rows = rows
        self._key_sets = [list(keys) for keys in key_sets]

    @cached_property
    def _hot(self) -> list[Row]:
        spark = self._rows.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        sample = self._rows.select(*sorted(set(chain(*self._key_sets)))).sample(
            fraction, seed=0
        )
        hashes = F.posexplode(
            F.array(*[F.xxhash64(*keys) for keys in self._key_sets])
        ).alias("key_set", "key_hash")
        key_counts = (
            sample.select(hashes)
            .groupBy("key_set", "key_hash")
            .agg(F.count("*").alias("hits"))
        )
        mean_partition_hits = key_counts.agg(F.sum("hits")).scalar() / (
            len(self._key_sets) * shuffle_partitions(spark)
        )
        min_hits = F.greatest(
            F.lit(threshold * fraction), HOT_PARTITION_SHARE * mean_partition_hits
        )
        return key_counts.filter(F.col("hits") >= min_hits).collect()

    def salts(self, keys: Sequence[str]) -> Column | None:
        """Return each row's salt bucket count: 1 for regular keys, more for hotter keys. None if no key is hot."""
        hot_key_hits = [
            (row.key_hash, row.hits)
            for row in self._hot
            if self._key_sets[row.key_set] == list(keys)
        ]
        if not hot_key_hits:
            return None
        (hashes, hits), key_hash = np.array(hot_key_hits, dtype=np.int64).T, F.xxhash64(
            *keys
        )
        salt_counts = hits.clip(
            max=_MAX_SALTS_PER_PARTITION * shuffle_partitions(self._rows.sparkSession)
        )
        salt_count_by_hash = F.map_from_arrays(F.lit(hashes), F.lit(salt_counts))
        return F.when(
            key_hash.isin(hashes.tolist()), salt_count_by_hash[key_hash]
        ).otherwise(1)


class FineHotKeySampler(HotKeySampler):
    """A ``HotKeySampler`` with lower thresholds that computes the maximum of column ``greatest`` in the same scan.

    ``probe`` has one row per sampled key and one for all unsampled rows, so its maximum is exactly that of ``rows``.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str], greatest: str):
        super().__init__(rows, *key_sets)
        threshold = _FINE_ROWS_SHARE * int(
            rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
        )
        fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        self._least_hits = threshold * fraction
        flagged = rows.withColumn("_sampled", F.rand(seed=0) < fraction)
        hashes = F.when(
            F.col("_sampled"), F.array(*[F.xxhash64(*keys) for keys in key_sets])
        )
        hashed = flagged.select(
            greatest, F.posexplode_outer(hashes).alias("key_set", "key_hash")
        )
        by_key = hashed.groupBy("key_set", "key_hash")
        self.probe = materialize(
            by_key.agg(
                F.count("key_hash").alias("hits"), F.max(greatest).alias(greatest)
            )
        )

    @cached_property
    def _hot(self) -> list[Row]:
        num_partitions = shuffle_partitions(self.probe.sparkSession)
        mean_partition_hits = self.probe.agg(F.sum("hits")).scalar() / (
            len(self._key_sets) * num_partitions
        )
        min_hits = F.greatest(
            F.lit(self._least_hits), _FINE_PARTITION_SHARE * mean_partition_hits
        )
        return self.probe.filter(F.col("hits") >= min_hits).collect()

    def salts(self, keys: Sequence[str]) -> Column | None:
        """Scale up ``HotKeySampler.salts`` to produce smaller buckets. Regular keys still get a single bucket."""
        salt_count = super().salts(keys)
        return None if salt_count is None else 1 + _FINE_PARTS * (salt_count - 1)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeySampler | None = None,
) -> DataFrame:
    salt_count = (hot_keys or HotKeySampler(rows, keys)).salts(keys)
    if salt_count is None:
        return rows.join(lookup, keys, how)
    # Hash the partition ID to spread duplicate rows. The salt ignores row order, so it is stable across task retries.
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns, F.spark_partition_id()), salt_count)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeySampler | None = None,
) -> DataFrame:
    """Join ``rows`` (inner or left) to a lookup with one row per key, avoiding stragglers caused by skew.

    A small lookup is broadcast. Otherwise hot keys are salted across partitions, and only their lookup rows
    are replicated. Pass ``hot_keys`` to share a sample between joins, or to sample a DataFrame that has
    the same key distribution as ``rows`` but is cheaper to scan.
    """
    if fits_broadcast_threshold(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), how, hot_keys)


def wide_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``lookup_join``, but never broadcast. Use this for lookups with long values.

    Long, similar values can compress 100x, so file size is not a reliable estimate of in-memory size.
    """
    return _salted_join(rows, lookup.hint("merge"), list(keys), how)
