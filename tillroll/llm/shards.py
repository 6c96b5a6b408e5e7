"""Sharding through fixed virtual slots.

Records are hashed into a few thousand slots that never change.  A small map
says which shard holds which slot.  It is stored by version; when shards are
added or sizes drift, a new version moves as few slots as it must, and only
the records of those slots are copied.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(*record: Column, slots: int = SLOTS) -> Column:
    """Slot of a record, from a hash over all given columns; nulls hash too."""
    return F.pmod(F.xxhash64(*record), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes of each slot; ``records`` needs virtual_slot and size."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """First map: the largest slots go first, each to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance_slots(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """Next map for ``shards`` shards, with few slots moved.

    Slots of removed shards move first.  Then the fullest shard gives slots to
    the emptiest one while that narrows the gap between them and either is off
    the mean by more than ``tolerance``."""
    held: dict[int, set[int]] = {shard: set() for shard in range(shards)}
    for slot, shard in placed.items():
        if shard < shards:
            held[shard].add(slot)
    load = {shard: sum(sizes.get(s, 0) for s in own) for shard, own in held.items()}
    homeless = sorted((s for s, shard in placed.items() if shard >= shards), key=lambda s: (-sizes.get(s, 0), s))
    for slot in homeless:
        shard = min(load, key=lambda x: (load[x], x))
        held[shard].add(slot)
        load[shard] += sizes.get(slot, 0)
    mean = sum(load.values()) / shards
    while True:
        full, thin = max(load, key=lambda x: (load[x], -x)), min(load, key=lambda x: (load[x], x))
        gap = load[full] - load[thin]
        fitting = [s for s in held[full] if 0 < sizes.get(s, 0) < gap]
        if not fitting or max(load[full] - mean, mean - load[thin]) <= tolerance * mean:
            return {slot: shard for shard, own in held.items() for slot in own}
        slot = min(fitting, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        held[full].remove(slot)
        held[thin].add(slot)
        load[full] -= sizes[slot]
        load[thin] += sizes[slot]


def write_slot_map(spark: SparkSession, placed: dict[int, int], folder: str, version: int) -> DataFrame:
    """Stores a map as ``<folder>/version=<n>``; an existing version is an error."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")
    return read_slot_map(spark, folder, version)


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def shard_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Adds shard and slot, the record's gapless place (from 0) in its shard.

    Places are numbered slot by slot, so no task sorts a whole shard; within a
    slot, records follow ``order``.  ``records`` needs virtual_slot and size."""
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = slot_map.join(records.groupBy("virtual_slot").agg(F.count("*").alias("slot_rows")), "virtual_slot")
    starts = counts.select("virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(before), F.lit(0)).alias("slot_start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    # One row per slot, so at most a few thousand: small enough to send everywhere.
    return (records.withColumn("slot_place", place).join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("slot_start") + F.col("slot_place") - 1).drop("slot_start", "slot_place"))
