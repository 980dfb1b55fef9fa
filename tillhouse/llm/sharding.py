"""Partition documents into size-balanced shards using a fixed number of virtual slots.

A record's slot never changes; only the small slot-to-shard map does. Adding a shard or rebalancing
after growth therefore moves a few slots and leaves all other records in place.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.expressions import text_or_empty
from tillhouse.operators.ranking import add_row_numbers
from tillhouse.storage import CommitLog, materialize

VIRTUAL_SLOTS = 4096

# Rebalancing stops once no two shards differ by more than this fraction of the mean shard size.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map, where ``shard_of[slot]`` is a virtual slot's shard."""

    version: int
    shards: int
    shard_of: list[int]

    def lookup(self, slot: Column) -> Column:
        """Return a slot's shard. The map is a literal in the query plan, which avoids a join."""
        return F.from_json(F.lit(str(self.shard_of)), "array<int>")[slot]

    def moves_since(self, previous: "SlotMap") -> list[tuple[int, int, int]]:
        """Return ``(slot, old_shard, new_shard)`` for each slot reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of, self.shard_of))
        return [(slot, old, new) for slot, (old, new) in pairs if old != new]


class SlotMapStore:
    """Stores every version of a slot map in a directory. New versions are committed atomically."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = VIRTUAL_SLOTS):
        self._journal = CommitLog(spark, folder)
        latest = self.latest()
        self.slots = len(latest.shard_of) if latest else slots

    def latest(self) -> SlotMap | None:
        """Return the latest version, or ``None`` if the store is empty."""
        record = self._journal.latest()
        return SlotMap(**record) if record else None

    def read(self, version: int) -> SlotMap:
        """Read the given version. Versions start at 0."""
        return SlotMap(**self._journal.read(version))

    def rebalance(self, slot_bytes: Sequence[int], num_shards: int) -> SlotMap:
        """Rebalance the latest map for these slot sizes and shard count, committing any change."""
        if not 0 < num_shards <= self.slots:
            raise ValueError(f"the number of shards must be from 1 to {self.slots}")
        latest = self.latest()
        shard_of = _balance_slots(
            slot_bytes, num_shards, latest.shard_of if latest else None
        )
        if latest and (latest.shards, latest.shard_of) == (num_shards, shard_of):
            return latest
        updated = SlotMap(len(self._journal), num_shards, shard_of)
        self._journal.append(asdict(updated))
        return updated


def virtual_slot(slots: int) -> Column:
    """Hash a document to a virtual slot by its id, or by its text if the id is null."""
    key_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    return F.pmod(key_hash, F.lit(slots)).cast("int")


def plan_shards(docs: DataFrame, store: SlotMapStore, num_shards: int) -> DataFrame:
    """Rebalance the slot map for the documents and return a manifest with one row per input row.

    The columns are ``doc_id``, ``size`` (UTF-8 bytes plus a separator), ``text_crc32``,
    ``virtual_slot``, ``shard``, ``map_version`` and ``place``, the zero-based row number within the
    shard, ordered by virtual slot and id.

    Null text is treated as empty. Rows with the same id share a slot and get consecutive positions,
    while duplicate texts with different ids are distributed independently. Documents are never
    split, so one that exceeds the target shard size produces an oversized shard. Other columns are
    ignored, and empty input returns an empty result.
    """
    encoded = text_or_empty().cast("binary")
    records = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(encoded).cast("bigint") + 1).alias("size"),
            F.crc32(encoded).alias("text_crc32"),
            virtual_slot(store.slots).alias("virtual_slot"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    slot_stats = (
        records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    )
    slot_bytes = {slot: size for slot, size, _ in slot_stats}
    slot_map = store.rebalance(
        [slot_bytes.get(slot, 0) for slot in range(store.slots)], num_shards
    )

    shard_offsets = [0] * (num_shards + 1)
    for slot, _, row_count in slot_stats:
        shard_offsets[slot_map.shard_of[slot] + 1] += row_count
    for shard in range(num_shards):
        shard_offsets[shard + 1] += shard_offsets[shard]
    assigned = records.withColumn("shard", slot_map.lookup(F.col("virtual_slot")))
    numbered = add_row_numbers(
        assigned, "shard", "virtual_slot", "doc_id", "text_crc32", "serial"
    )
    row_index = F.col("position") - 1 - F.lit(shard_offsets)[F.col("shard")]
    manifest = numbered.withColumns(
        {"map_version": F.lit(slot_map.version), "place": row_index}
    )
    return manifest.drop("position", "serial")


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new Parquet dataset, partitioned by shard.

    Any existing ``shard`` column is replaced. Large shards are written by multiple tasks.
    """
    shard = slot_map.lookup(virtual_slot(len(slot_map.shard_of)))
    sharded = docs.withColumn("shard", shard).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(path)


def _balance_slots(
    sizes: Sequence[int], num_shards: int, previous: Sequence[int] | None
) -> list[int]:
    """Allocate unassigned slots, largest first, then move slots from larger to smaller shards."""
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].append(slot)
        loads[shard] += sizes[slot]

    unassigned = []
    for slot in range(len(sizes)):
        if previous and previous[slot] < num_shards:
            assign_slot(slot, previous[slot])
        else:
            unassigned.append(slot)
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        assign_slot(slot, loads.index(min(loads)) if sizes[slot] else slot % num_shards)

    while move := _find_next_move(sizes, slots_by_shard, loads):
        slot, source, target = move
        slots_by_shard[source].remove(slot)
        loads[source] -= sizes[slot]
        assign_slot(slot, target)
    shard_of = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_of[slot] for slot in range(len(sizes))]


def _find_next_move(
    sizes: Sequence[int], slots_by_shard: list[list[int]], loads: list[int]
) -> tuple[int, int, int] | None:
    """Return the next ``(slot, source, target)`` move to the least-loaded shard, or ``None``.

    The slot must be smaller than the load gap between the shards, which guarantees termination.
    """
    target = loads.index(min(loads))
    mean_load = sum(loads) / len(loads)
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        gap = loads[source] - loads[target]
        if gap <= TOLERANCE * mean_load:
            break
        if candidates := [
            slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
        ]:
            ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
            return (
                min(candidates, key=lambda slot: abs(sizes[slot] - ideal_size)),
                source,
                target,
            )
    return None
