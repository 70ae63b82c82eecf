"""Shards of near-equal size through fixed virtual slots.

Rows are hashed into thousands of slots, and a small stored map says which
shard has which slot. Looking up rows only reads the map. Growing or rebalancing
writes its next version, and only the slots that this moves change shard. The map
has one row for every slot, however large the table is and whether it has rows or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 8192
ROW_BYTES = 16


def slot_of(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """A row's slot. The text counts too, so rows without an id spread as well."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def plan_slots(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The shard of each slot that holds rows: ``slot, shard``.

    ``sizes`` has ``slot, bytes`` for the slots that hold rows. Slots of the
    previous version stay where they are while their shard is below the mean
    size; the rest, and slots new to the map, go one by one, the largest first,
    to the shard that is smallest then."""
    if previous is None:
        held = sizes.select("slot", "bytes", F.lit(None).cast("int").alias("shard"))
    else:
        mean = F.sum("bytes").over(Window.partitionBy()) / shards
        filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "slot"))
        held = (sizes.join(previous, "slot", "left")
                .select("slot", "bytes", F.when((F.col("shard") < shards) & (filled <= mean), F.col("shard")).alias("shard")))
    slot = F.struct("bytes", "slot", "shard")
    folded = held.agg(F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), slot)), asc=False).alias("free"),
                      F.collect_list(F.when(F.col("shard").isNotNull(), slot)).alias("kept"))
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.aggregate(
        F.filter("kept", lambda k: k["shard"] == s), F.lit(0).cast("long"), lambda total, k: total + k["bytes"]))

    def place(state: Column, item: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(F.transform(state["loads"], lambda load, i: F.when(i == least, load + item["bytes"]).otherwise(load))
                        .alias("loads"), F.concat(state["placed"], F.array(least)).alias("placed"))

    placed = F.aggregate("free", F.struct(start.alias("loads"), F.array().cast("array<int>").alias("placed")), place)["placed"]
    dealt = folded.select("kept", F.arrays_zip(F.col("free.slot").alias("slot"), placed.alias("shard")).alias("dealt"))
    pairs = F.concat(F.transform("dealt", lambda d: F.struct(d["slot"].alias("slot"), d["shard"].alias("shard"))),
                     F.transform("kept", lambda k: F.struct(k["slot"].alias("slot"), k["shard"].alias("shard"))))
    return dealt.select(F.explode(pairs).alias("p")).select("p.slot", "p.shard")


def _sized(docs: DataFrame, slots: int) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       slot_of(F.col("doc_id"), text, slots).alias("virtual_slot"))


def rebalance(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> None:
    """Write the next version of the slot map at ``map_path``, so that the rows of
    ``docs`` (``doc_id``, ``text``) make shards of near-equal size. Slots that have no
    rows now keep their shard, or get one in turn. Older versions stay."""
    spark = docs.sparkSession
    stored = read_slot_map(spark, map_path)
    newest = stored.agg(F.max("version")).first()[0]
    previous = stored.where(F.col("version") == newest) if newest else None
    sizes = _sized(docs, slots).groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"))
    planned = plan_slots(sizes, shards, previous)
    empty = spark.range(slots).select(F.col("id").cast("int").alias("slot")).join(planned, "slot", "left_anti")
    earlier = stored.where(F.col("version") == F.lit(newest)).select("slot", F.when(F.col("shard") < shards, F.col("shard")).alias("earlier"))
    kept = empty.join(earlier, "slot", "left").select("slot", F.coalesce("earlier", F.col("slot") % shards).alias("shard"))
    (planned.union(kept).withColumn("version", F.lit((newest or 0) + 1)).coalesce(1)
     .write.partitionBy("version").mode("append").parquet(map_path))


def shard_rows(docs: DataFrame, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``; other columns are ignored) with
    its shard by the newest slot map: ``doc_id, size, text_crc32, virtual_slot, shard,
    position``. Which other rows there are doesn't matter to a row's shard.

    ``size`` is the text's UTF-8 bytes (none for a null) plus 16 for the row.
    ``position`` numbers a shard's rows from 0 without gaps. It is a slot's first
    position plus the row's number within the slot, so no task sorts a whole
    shard. Repeated rows get a position each."""
    rows = _sized(docs, slots)
    stored = read_slot_map(docs.sparkSession, map_path)
    slot_map = stored.where(F.col("version") == F.lit(stored.agg(F.max("version")).first()[0])).select("slot", "shard")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col("virtual_slot").alias("slot")).agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "slot")
              .select(F.col("slot").alias("virtual_slot"), "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("within")).alias("position")))


def read_slot_map(spark, path: str) -> DataFrame:
    """All versions stored at ``path``; none where nothing is stored yet."""
    known = spark.read.schema("slot int, shard int, version int")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)
    return known.parquet(path) if exists else spark.createDataFrame([], "slot int, shard int, version int")
