"""Sharding through fixed virtual slots.

Records hash into a few thousand slots that never change.  A small map assigns each slot to a
shard; it is stored with a version, and rebalancing edits it by moving single slots, so most
records stay where they are.  Only the map, whose size is the number of slots, ever reaches the
driver or is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of every virtual slot, at one version."""

    version: int
    n_shards: int
    shards: tuple[int, ...]


def first_map(n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
    """Slots dealt to the shards in turn."""
    return SlotMap(1, n_shards, tuple(slot % n_shards for slot in range(n_slots)))


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Add this version to the folder of maps; a stored version is never overwritten."""
    rows = [(slot, shard, slot_map.n_shards) for slot, shard in enumerate(slot_map.shards)]
    frame = spark.createDataFrame(rows, "virtual_slot int, shard int, n_shards int").coalesce(1)
    frame.write.parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """A stored version of the map, the latest if none is named."""
    maps = spark.read.parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return SlotMap(version, rows[0].n_shards, tuple(row.shard for row in rows))


def text_bytes(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 length and a separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(key: Column, n_slots: int = N_SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_slots)).cast("int")


def slot_loads(sized: DataFrame, n_slots: int = N_SLOTS) -> tuple[list[int], list[int]]:
    """Total `size` and rows of every slot of a table with `virtual_slot` and `size`."""
    loads, rows = [0] * n_slots, [0] * n_slots
    for row in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        loads[row.virtual_slot], rows[row.virtual_slot] = row.size, row.n
    return loads, rows


def rebalance(slot_map: SlotMap, loads: list[int], n_shards: int | None = None) -> SlotMap:
    """The next version of the map: single slots move from the fullest to the emptiest shard.

    Each move takes the slot that best halves the gap between the two, until no move narrows
    it.  More shards than before start empty; slots of removed shards are dealt out first.
    """
    n_shards = n_shards or slot_map.n_shards
    shards = [shard if shard < n_shards else slot % n_shards for slot, shard in enumerate(slot_map.shards)]
    members: list[set[int]] = [set() for _ in range(n_shards)]
    totals = [0] * n_shards
    for slot, shard in enumerate(shards):
        members[shard].add(slot)
        totals[shard] += loads[slot]
    while True:
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[full] - totals[empty]
        movable = [slot for slot in members[full] if 0 < loads[slot] < gap]
        if not movable:
            return replace(slot_map, version=slot_map.version + 1, n_shards=n_shards, shards=tuple(shards))
        slot = min(movable, key=lambda s: (abs(2 * loads[s] - gap), s))
        members[full].remove(slot)
        members[empty].add(slot)
        totals[full] -= loads[slot]
        totals[empty] += loads[slot]
        shards[slot] = empty


def assign_shards(sized: DataFrame, slot_map: SlotMap, key: str, slot_rows: list[int]) -> DataFrame:
    """`sized` with its `shard` and its gapless position `slot` within the shard, from 0.

    Rows are numbered inside their virtual slot, in key order, after the rows of the shard's
    earlier slots; so no task sorts a whole shard.  `slot_rows` are the counts of `slot_loads`.
    """
    before, entries = [0] * slot_map.n_shards, []
    for slot, shard in enumerate(slot_map.shards):
        entries.append((slot, shard, before[shard]))
        before[shard] += slot_rows[slot]
    places = sized.sparkSession.createDataFrame(entries, "virtual_slot int, shard int, first long")
    numbered = sized.withColumn("nth", F.expr(f"row_number() over (partition by virtual_slot order by `{key}`)"))
    return (
        numbered.join(F.broadcast(places), "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("nth") - 1)
        .drop("first", "nth")
    )


def shard_documents(docs: DataFrame, n_shards: int, map_folder: str) -> DataFrame:
    """Every document's shard such that the shards' bytes are nearly equal.

    The latest map in `map_folder` is edited, or a first one made, and its new version stored
    there.  NULL texts count one byte; an empty table gives an empty result.  Text bytes and
    checksum come along so that readers can check a shard's content.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(F.col("doc_id")).alias("virtual_slot"),
    )
    loads, rows = slot_loads(sized)
    try:
        current = load_map(spark, map_folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current = first_map(n_shards)
        save_map(spark, current, map_folder)
    edited = rebalance(current, loads, n_shards)
    save_map(spark, edited, map_folder)
    return assign_shards(sized, edited, "doc_id", rows).withColumn("map_version", F.lit(edited.version))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write the documents as one Parquet folder per shard (`shard=0`, `shard=1`, ...)."""
    docs.join(assigned.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(path)
