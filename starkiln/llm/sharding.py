"""Sharding of records over fixed virtual slots.

Records are hashed on their id into a fixed number of virtual slots. Bytes are
summed per slot, and a small map says which shard holds each slot. Rebalancing
edits the map: slots move, records keep their slot. Maps are kept as numbered
versions, so that readers can name the one they use.

The map is built by one fold in SQL over at most `n_slots` rows: slots are
placed largest first, each on the shard with the fewest bytes so far. An edit
keeps every slot where it is unless its shard is gone or holds more than its
share; only those slots are placed anew.

Null texts count as empty, null ids share one slot, equal rows are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 4096


def virtual_slot(id_col: str, n_slots: int = N_SLOTS) -> Column:
    """The slot of a record, decided by its id and the number of slots alone."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows per slot; `records` has virtual_slot and size."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def assign_slots(slots: DataFrame, n_shards: int, previous: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """The slot-to-shard map: virtual_slot, bytes, rows, shard.

    With a `previous` map, a shard keeps its largest slots as long as they fit
    into its fair share plus `slack`; the rest is placed on the emptiest shards.
    """
    if previous is None:
        current = slots.withColumn("shard", F.lit(None).cast("int"))
    else:
        share = slots.agg(F.sum("bytes") * F.lit((1 + slack) / n_shards)).scalar()
        held = slots.join(F.broadcast(previous.select("virtual_slot", "shard")), "virtual_slot", "left")
        filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
        keeps = (F.col("shard") < n_shards) & (filled <= share)
        current = held.withColumn("keeps", keeps).withColumn("shard", F.when(F.col("keeps"), F.col("shard"))).drop("keeps")
    entry = F.struct("virtual_slot", "bytes", "rows", "shard")
    gathered = current.agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("bytes")).alias("order"), F.col("virtual_slot").alias("tie"), entry.alias("slot")))
        ).alias("slots")
    ).select(F.transform("slots", lambda s: s["slot"]).alias("slots"))

    def load_of(shard: Column) -> Column:
        kept = F.filter("slots", lambda s: s["shard"] == shard)
        return F.aggregate(kept, F.lit(0).cast("bigint"), lambda total, s: total + s["bytes"])

    def place(state: Column, slot: Column) -> Column:
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == target, load + slot["bytes"]).otherwise(load)).alias("loads"),
            F.concat(
                state["placed"],
                F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), slot["bytes"].alias("bytes"), slot["rows"].alias("rows"), target.alias("shard"))),
            ).alias("placed"),
        )

    start = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), load_of).alias("loads"),
        F.filter("slots", lambda s: s["shard"].isNotNull()).alias("placed"),
    )
    free = F.filter("slots", lambda s: s["shard"].isNull())
    return gathered.select(F.inline(F.aggregate(free, start, place, lambda state: state["placed"])))


def save_map(slot_map: DataFrame, map_dir: str, version: int) -> DataFrame:
    """Store a map under its version number; an existing version is never replaced."""
    path = f"{map_dir.rstrip('/')}/version={version}"
    slot_map.coalesce(1).write.mode("error").parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def load_map(spark: SparkSession, map_dir: str, version: int | None = None) -> DataFrame:
    """A stored map; without a version the latest one."""
    maps = spark.read.parquet(map_dir)
    wanted = F.lit(version) if version is not None else maps.agg(F.max("version")).scalar()
    return maps.filter(F.col("version") == wanted).drop("version")


def place_records(records: DataFrame, slot_map: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add `shard` and `slot`, the record's place in its shard (0, 1, ... without gaps).

    A place is the number of records in the shard's earlier virtual slots plus
    the rank inside the own virtual slot, so no window spans a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order_cols)) - 1
    return (
        records.withColumn("_rank", rank)
        .join(F.broadcast(offsets), "virtual_slot")
        .withColumn("slot", (F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_offset", "_rank")
    )
