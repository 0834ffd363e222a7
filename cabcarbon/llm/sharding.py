"""Shards documents through a fixed number of virtual slots.

A document's id decides its slot for good. A small versioned map says which
shard holds each slot. Growing or evening out the shards edits the map and
moves whole slots; no document is ever hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.llm.storage import new_folder, stored

SLOTS = 4096
SHARDS = 16
MAP_SCHEMA = "version int, virtual_slot int, shard int, first_place long, bytes long"


def even_map(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Slot to shard, largest slot first, each into the shard with the fewest bytes."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + sizes[slot], shard))
    return out


def edited_map(previous: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """The previous map with as few slots moved as it takes to even out the shards.

    Slots of shards that no longer exist move first. Then the fullest shard
    gives the emptiest one its largest slot that narrows the gap, until shards
    lie within ``tolerance`` of the mean or no move helps.
    """
    out = {s: previous.get(s, shards) for s in sizes}
    held = [0] * shards
    for s, shard in out.items():
        if shard < shards:
            held[shard] += sizes[s]
    for s in sorted((s for s in out if out[s] >= shards), key=lambda s: (-sizes[s], s)):
        out[s] = min(range(shards), key=lambda k: (held[k], k))
        held[out[s]] += sizes[s]
    mean = sum(held) / shards
    while True:
        full, empty = max(range(shards), key=lambda k: (held[k], -k)), min(range(shards), key=lambda k: (held[k], k))
        gap = held[full] - held[empty]
        fits = [s for s in out if out[s] == full and 0 < sizes[s] < gap]
        if gap <= tolerance * mean or not fits:
            return out
        s = min(fits, key=lambda s: (abs(gap / 2 - sizes[s]), s))
        out[s] = empty
        held[full] -= sizes[s]
        held[empty] += sizes[s]


def slot_of(key) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def write_slot_map(docs: DataFrame, shards: int, map_dir: str, version: int = 1) -> DataFrame:
    """Writes and returns version ``version`` of the map for ``docs``.

    ``docs`` has virtual_slot and bytes. Version 1 starts anew; a later one
    edits the version before it. The driver only sees one row per slot, of
    which there are ``SLOTS`` at most.
    """
    spark = docs.sparkSession
    found = {r[0]: (r[1], r[2]) for r in docs.groupBy("virtual_slot").agg(F.sum("bytes"), F.count("*")).collect()}
    sizes = {s: b for s, (b, _) in found.items()}
    if version > 1:
        old = spark.read.schema(MAP_SCHEMA).parquet(f"{map_dir}/version={version - 1}")
        slots = edited_map({r.virtual_slot: r.shard for r in old.select("virtual_slot", "shard").collect()}, sizes, shards)
    else:
        slots = even_map(sizes, shards)
    place = [0] * shards
    rows = []
    for s in sorted(slots):
        rows.append((version, s, slots[s], place[slots[s]], sizes[s]))
        place[slots[s]] += found[s][1]
    path = f"{map_dir}/version={version}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.schema(MAP_SCHEMA).parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS, map_dir: str | None = None, version: int = 1) -> DataFrame:
    """Adds a shard to every document so that shards hold nearly equal bytes.

    ``docs`` has doc_id and either text or a long ``bytes``. Returns one row
    per input row: document (struct of all its columns), bytes, virtual_slot,
    shard and place, which counts a shard's rows from 0 without gaps. A null
    text has no bytes; each row counts one byte more than its text. Repeated
    rows share a slot. An empty table gives no rows.
    """
    own = "bytes" in docs.columns and "text" not in docs.columns
    size = F.col("bytes").cast("long") if own else F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), slot_of(F.col("doc_id")).alias("virtual_slot"),
                       size.alias("bytes"), F.col("doc_id").alias("key"))
    slots = write_slot_map(rows, shards, map_dir or new_folder(docs.sparkSession, "slot-map"), version)
    within = Window.partitionBy("virtual_slot").orderBy("key", "bytes")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(slots.select("virtual_slot", "shard", "first_place")), "virtual_slot")
        .select("document", "bytes", "virtual_slot", "shard", (F.col("first_place") + F.col("place")).alias("place"))
    )


def file_places(docs: DataFrame) -> DataFrame:
    """Adds part, file and row: where each row stands in the files that ``docs``
    was read from. Rows that were computed instead are first stored in their order."""
    try:
        at = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        at = stored(docs, "in-order").select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return at.withColumn("part", F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).try_cast("long"))


def shard_in_order(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds shard and place to stored documents, whose order each shard keeps.

    ``docs`` has doc_id and text and stands in its files in training order.
    Returns one row per input row: its own columns, shard (as in
    ``shard_documents``) and place, which counts a shard's rows from 0 without
    gaps, earlier documents first. Columns named shard, place, part, file or row
    are replaced or dropped. Null ids share a slot, and repeated rows each have
    a place. Only ids and sizes are sorted; the texts move once.
    """
    names = ("shard", "place", "part", "file", "row")
    own = [c for c in docs.columns if c.lower() not in names]
    docs = file_places(docs.select(*own))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = stored(docs.select("part", "file", "row", slot_of(F.col("doc_id")).alias("virtual_slot"), size.alias("bytes")), "places-in-files")
    slots = write_slot_map(rows, shards, new_folder(docs.sparkSession, "slot-map"))
    rows = rows.join(F.broadcast(slots.select("virtual_slot", "shard")), "virtual_slot").select("part", "file", "row", "shard")
    # A shard's rows of one file are counted in one task, those of the files before it by a sum over files.
    before = Window.partitionBy("shard").orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part", "file").count().select("shard", "file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "file").orderBy("row")) - 1
    places = rows.select("shard", "file", "row", inside.alias("n")).join(starts, ["shard", "file"]).select("file", "row", "shard", (F.col("start") + F.col("n")).alias("place"))
    return docs.join(places, ["file", "row"]).select(*own, "shard", "place")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("bytes"), F.crc32(text).alias("text_crc32")), "shard-sizes")
    return shard_documents(docs).select(
        "document.doc_id", F.col("bytes").alias("size"), "document.text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
