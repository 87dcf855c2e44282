"""Sharding with a fixed number of virtual slots, implemented in Spark SQL only.

Each document id hashes permanently to one of thousands of slots. A small, versioned map assigns slots to shards,
and rebalancing updates that map to minimise data movement. Hashing the id rather than the text prevents large
groups of duplicates from causing skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.documents import materialize
from fleetledger.llm.skew import with_offsets
from fleetledger.sources.tables import Table

# Per-record storage in addition to the text: an id and a length.
RECORD_OVERHEAD_BYTES = 16
# Limits the size of the map, which is broadcast and is rebalanced in a single task.
MAX_SLOTS = 65_536


def record_size() -> Column:
    """Return the size of a document's shard record in bytes."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def _virtual_slot(slots: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int")


def _assign_slots_greedily(slots: DataFrame, num_shards: int) -> DataFrame:
    """Assign each slot flagged by ``moves`` to the currently least-loaded shard, largest slot first."""
    all_shards = slots.sparkSession.range(num_shards).select(
        F.col("id").cast("int").alias("shard"), F.lit(0).alias("bytes")
    )
    retained_slots = (
        slots.filter(~F.col("moves")).select("shard", "bytes").unionByName(all_shards)
    )
    loads = retained_slots.groupBy("shard").agg(
        F.struct(F.sum("bytes").alias("bytes"), "shard").alias("load")
    )
    slots_to_move = slots.filter("moves").select(
        F.struct("bytes", "virtual_slot").alias("mover")
    )
    collected_df = loads.unionByName(slots_to_move, allowMissingColumns=True).agg(
        F.sort_array(F.collect_list("load")).alias("loads"),
        F.sort_array(F.collect_list("mover"), False).alias("movers"),
    )

    def assign_slot(acc: Column, slot: Column) -> Column:
        least_loaded = acc["loads"][0]
        updated_load = least_loaded.withField(
            "bytes", least_loaded["bytes"] + slot["bytes"]
        )
        return F.struct(
            F.sort_array(
                F.array_append(F.slice(acc["loads"], 2, num_shards), updated_load)
            ).alias("loads"),
            F.array_append(acc["chosen"], least_loaded["shard"]).alias("chosen"),
        )

    initial_state = F.struct("loads", F.array().cast("array<int>").alias("chosen"))
    assigned_df = collected_df.withColumn(
        "shard", F.aggregate("movers", initial_state, assign_slot)["chosen"]
    )
    return assigned_df.select(F.inline(F.arrays_zip("movers", "shard"))).select(
        "movers.virtual_slot", "shard", "movers.bytes"
    )


def rebalance_shards(slots: DataFrame, num_shards: int) -> DataFrame:
    """Rebalance a map of ``virtual_slot``, ``shard`` and ``bytes`` into ``num_shards`` shards of similar size.

    Each shard retains its slots, largest first, up to the mean shard size, and always retains its largest slot.
    The remaining slots and those of removed shards are reassigned greedily. Empty slots cost nothing to move,
    so they are distributed round-robin by slot number.
    """
    is_empty = F.col("bytes") == 0
    size = F.col("bytes")
    map_df = slots.withColumn(
        "shard",
        F.when(is_empty, F.col("virtual_slot") % num_shards).otherwise(F.col("shard")),
    )
    load = F.sum(size).over(
        Window.partitionBy("shard").orderBy(size.desc(), "virtual_slot")
    )
    overflows = (
        (load > F.sum(size).over(Window.partitionBy()) / num_shards)
        & (load > size)
        & ~is_empty
    )
    flagged_df = map_df.withColumn("moves", overflows | (F.col("shard") >= num_shards))
    return (
        flagged_df.filter(~F.col("moves"))
        .drop("moves")
        .unionByName(_assign_slots_greedily(flagged_df, num_shards))
    )


class ShardMap:
    """A versioned slot-to-shard map stored at ``path``. Each version is written atomically."""

    def __init__(self, spark: SparkSession, path: str, slots: int = 4096):
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(f"slots must be between 1 and {MAX_SLOTS}")
        self.spark, self.slots = spark, slots
        self._table = Table(spark, path, "version")
        if self.versions() and (stored_slots := self.read().count()) != slots:
            raise ValueError(
                f"the map at {path} has {stored_slots} slots, and their number can't change"
            )

    def versions(self) -> list[int]:
        """Return the stored version numbers in ascending order, starting at 1."""
        return sorted(self._table.days())

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (default: latest) as ``virtual_slot``, ``shard``, ``bytes``, ``shards`` and ``version``."""
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise ValueError(
                f"the map has versions {versions}; rebalance makes the next"
            )
        return self._table.read([version or versions[-1]])

    def rebalance(
        self, docs: DataFrame, num_shards: int, tolerance: float = 0.02
    ) -> int:
        """Write a version that balances ``docs`` by size across ``num_shards`` shards, and return its number.

        The latest version is reused if it has that many shards and none exceeds the mean by more than ``tolerance``.
        """
        if not 1 <= num_shards <= self.slots:
            raise ValueError(
                f"shards must be between 1 and the number of slots, {self.slots}"
            )
        latest = max(self.versions(), default=0)
        slot = F.col("id").cast("int")
        initial_map = self.spark.range(self.slots).select(
            slot.alias("virtual_slot"), (slot % num_shards).alias("shard")
        )
        current_map = (
            self.read(latest).select("virtual_slot", "shard") if latest else initial_map
        )
        sizes = docs.groupBy(_virtual_slot(self.slots).alias("virtual_slot")).agg(
            F.sum(record_size()).alias("bytes")
        )
        slots = materialize(
            current_map.join(sizes, "virtual_slot", "left").fillna(0, "bytes")
        )
        if latest and self.read(latest).first()["shards"] == num_shards:
            loads = slots.groupBy("shard").agg(F.sum("bytes").alias("load"))
            if loads.agg(
                F.max("load") <= (1 + tolerance) * F.sum("load") / num_shards
            ).first()[0]:
                return latest
        self._table.append(
            rebalance_shards(slots, num_shards).withColumns(
                {"shards": F.lit(num_shards), "version": F.lit(latest + 1)}
            )
        )
        return latest + 1

    def moves(self, from_version: int, to_version: int) -> DataFrame:
        """Return the slots to copy between versions: ``virtual_slot``, ``from_shard``, ``to_shard`` and ``bytes``."""
        old_map = self.read(from_version).select(
            "virtual_slot", F.col("shard").alias("from_shard")
        )
        new_map = self.read(to_version).select(
            "virtual_slot", F.col("shard").alias("to_shard"), "bytes"
        )
        return old_map.join(new_map, "virtual_slot").filter(
            F.col("from_shard") != F.col("to_shard")
        )

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle.

        Every row is assigned, even if its text is null, empty or larger than the target shard size. Rows with the
        same id share a slot, as do rows with a null id. Empty input produces empty output.
        """
        slot_to_shard = F.broadcast(self.read(version).select("virtual_slot", "shard"))
        return (
            docs.drop("shard")
            .withColumn("virtual_slot", _virtual_slot(self.slots))
            .join(slot_to_shard, "virtual_slot")
        )


def with_positions(assigned_df: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``position`` per shard, ordered by slot and id. Duplicates get distinct positions."""
    return with_offsets(
        assigned_df, "position", "shard", "virtual_slot", ["doc_id"], F.lit(1)
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Large shards are split across multiple write tasks."""
    sorted_df = assigned_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
