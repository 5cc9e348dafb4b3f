"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its text, so identical texts share a shard. A small map assigns slots
to shards. When the corpus or the number of shards changes, the map is rebalanced, and records move
to another shard only if their slot is reassigned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtledger import files
from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.joins import Lookup, join_lookups
from courtledger.scratch import Workspace, materialize

# A record's size is its UTF-8 text plus a 64-bit id.
RECORD_BYTES = "coalesce(bigint(octet_length(text)), 0) + 8"

_SLOT_MAP_SCHEMA = (
    "version int, n_shards int, slot int, shard int, scattered boolean, bytes bigint"
)


def _primary_slot(n_slots: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(text), {n_slots:d}))")


def _salted_slot(n_slots: int) -> Column:
    return F.expr(f"int(pmod(xxhash64(text, bigint(doc_id)), {n_slots:d}))")


def _choose_slot(primary: Column, salted: Column, is_salted: np.ndarray) -> Column:
    return F.when(primary.isin(np.flatnonzero(is_salted).tolist()), salted).otherwise(
        primary
    )


def rebalance_shards(
    shards: np.ndarray, slot_bytes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Reassign slots to balance shard sizes with little data movement.

    Slots of removed shards are redistributed first. Slots then move one at a time from larger
    shards to the smallest, until sizes differ by at most ``tolerance`` times the mean or no move
    improves the balance.
    """
    shards = np.where(shards < n_shards, shards, np.arange(len(shards)) % n_shards)
    loads = np.bincount(shards, slot_bytes, n_shards)
    mean_load = loads.mean()

    def find_slot_to_move(target: int) -> int | None:
        for source in np.argsort(-loads, kind="stable"):
            gap = loads[source] - loads[target]
            if gap <= tolerance * mean_load:
                break
            movable_slots = np.flatnonzero(
                (shards == source) & (slot_bytes > 0) & (slot_bytes < gap)
            )
            if len(movable_slots):
                ideal_bytes = min(
                    abs(loads[source] - mean_load), mean_load - loads[target], gap / 2
                )
                return movable_slots[
                    np.abs(slot_bytes[movable_slots] - ideal_bytes).argmin()
                ]
        return None

    while (slot := find_slot_to_move(target := loads.argmin())) is not None:
        loads[shards[slot]] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]
        shards[slot] = target
    return shards


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map, with each slot's size in bytes at creation time.

    ``scattered`` flags skewed slots that would fill over half a shard, for example because of a
    large group of duplicates. Their records are salted by id to spread them across all slots.
    """

    version: int
    n_shards: int
    shards: np.ndarray
    scattered: np.ndarray
    slot_bytes: np.ndarray

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add each row's ``virtual_slot`` and ``shard``, without a shuffle."""
        n_slots = len(self.shards)
        slot = _choose_slot(
            _primary_slot(n_slots), _salted_slot(n_slots), self.scattered
        )
        shard_lookup = F.from_json(F.lit(str(self.shards.tolist())), "array<int>")
        with_slots = docs.withColumn("virtual_slot", slot)
        return with_slots.withColumn("shard", shard_lookup[F.col("virtual_slot")])


@dataclass(frozen=True)
class ShardStore:
    """A folder that stores every version of a slot map and the shards written for each.

    Null texts count as zero bytes. Null texts and ids are hashed like any other value. Duplicate
    rows are preserved and stored next to each other. Empty input produces a map but no shards.
    """

    spark: SparkSession
    folder: str
    n_slots: int = 8192

    def slot_map(self, version: int | None = None) -> SlotMap | None:
        """Load the given map version (the latest by default), or return None if it is missing."""
        if not files.exists(self.spark, f"{self.folder}/slot_maps"):
            return None
        maps = self.spark.read.schema(_SLOT_MAP_SCHEMA).parquet(
            f"{self.folder}/slot_maps"
        )
        version = version or maps.selectExpr("max(version)").first()[0]
        rows = maps.filter(F.col("version") == version).toArrow().sort_by("slot")
        if not len(rows):
            return None
        columns = (rows[name].to_numpy() for name in ("shard", "scattered", "bytes"))
        return SlotMap(version, rows["n_shards"][0].as_py(), *columns)

    def rebalance(
        self, docs: DataFrame, n_shards: int, tolerance: float = 0.001
    ) -> SlotMap:
        """Measure slot sizes in ``docs``, rebalance the latest map and save it as a new version."""
        latest_map = self.slot_map() or self._even_map(n_shards)
        if not 0 < n_shards <= len(latest_map.shards):
            raise ValueError(f"There must be 1 to {len(latest_map.shards)} shards.")
        is_salted, slot_bytes = self._weigh(docs, latest_map.scattered, n_shards)
        shards = rebalance_shards(latest_map.shards, slot_bytes, n_shards, tolerance)
        new_map = SlotMap(
            latest_map.version + 1, n_shards, shards, is_salted, slot_bytes
        )
        self._store(new_map)
        return new_map

    def write(self, docs: DataFrame, slot_map: SlotMap) -> DataFrame:
        """Write the shards for a map version and return them as loaded by ``read``.

        Each version can be written only once. A shard is a folder of Parquet files sorted by slot
        and id, written by as many tasks as its size requires.
        """
        assigned = slot_map.assign(docs)
        sort_keys = "shard", "virtual_slot", "doc_id", F.xxhash64("text")
        sorted_docs = assigned.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_docs.write.parquet(
            self._shards(slot_map), partitionBy="shard", compression="zstd"
        )
        return self.read(slot_map, assigned.schema)

    def read(self, slot_map: SlotMap, schema: StructType | None = None) -> DataFrame:
        """Read rows with their ``virtual_slot``, ``shard`` and zero-based ``position`` in it."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        stored = reader.parquet(self._shards(slot_map))
        metadata = stored.metadataColumn("_metadata")
        rows = stored.select(
            F.struct("*").dropFields("position").alias("record"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
        )
        cumulative_rows = (
            "sum(n_rows) OVER (PARTITION BY shard ORDER BY length(file), file)"
        )
        file_offsets = (
            rows.groupBy("record.shard", "file")
            .agg(*to_aliased_columns(n_rows="count(*)"))
            .selectExpr("file", f"{cumulative_rows} - n_rows AS start")
        )
        offset_lookup = Lookup(materialize(file_offsets, "shard-files"), ["file"])
        with_offsets = join_lookups(rows, offset_lookup, spread_by=["row"])
        return with_offsets.selectExpr("record.*", "start + row AS position")

    def _shards(self, slot_map: SlotMap) -> str:
        return f"{self.folder}/shards_{slot_map.version}"

    def _even_map(self, n_shards: int) -> SlotMap:
        shards = np.arange(self.n_slots) * n_shards // self.n_slots
        return SlotMap(
            0, n_shards, shards, np.zeros(self.n_slots, bool), np.zeros_like(shards)
        )

    def _weigh(
        self, docs: DataFrame, is_salted: np.ndarray, n_shards: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated mask of salted slots and each slot's size in bytes after salting."""
        n_slots = len(is_salted)
        slot_columns = _primary_slot(n_slots).alias("home"), _salted_slot(
            n_slots
        ).alias("away")
        with Workspace(self.spark, "slots") as workspace:
            records = workspace.save(
                docs.select(*slot_columns, *to_aliased_columns(size=RECORD_BYTES))
            )

            def sum_bytes_by_slot(slot: Column) -> np.ndarray:
                totals = (
                    records.groupBy(slot.alias("slot"))
                    .agg(*to_aliased_columns(size="sum(size)"))
                    .toArrow()
                )
                sizes = np.zeros(n_slots, np.int64)
                sizes[totals["slot"].to_numpy()] = totals["size"].to_numpy()
                return sizes

            sizes = sum_bytes_by_slot(F.col("home"))
            is_salted = is_salted | (sizes > sizes.sum() / (2 * n_shards))
            if is_salted.any():
                sizes = sum_bytes_by_slot(
                    _choose_slot(F.col("home"), F.col("away"), is_salted)
                )
        return is_salted, sizes

    def _store(self, slot_map: SlotMap) -> None:
        """Save a map version as a single file, so that the write is atomic."""
        files.mark_managed_folder(self.spark, self.folder, "shard_store")
        n_slots = len(slot_map.shards)
        columns = {
            "version": np.full(n_slots, slot_map.version),
            "n_shards": np.full(n_slots, slot_map.n_shards),
            "slot": np.arange(n_slots),
            "shard": slot_map.shards,
            "scattered": slot_map.scattered,
            "bytes": slot_map.slot_bytes,
        }
        df = self.spark.createDataFrame(
            pa.table(columns), StructType.fromDDL(_SLOT_MAP_SCHEMA)
        )
        df.coalesce(1).write.parquet(f"{self.folder}/slot_maps", mode="append")
