"""Groups documents whose SimHash fingerprints differ in few bits, with BK-trees.

In a BK-tree every child hangs at its Hamming distance from the parent, so a
search follows only the edges within the radius. One tree over all fingerprints
would outgrow any machine. The fingerprints are therefore dealt into shards by
some of their bits: of three parts of the other bits, two fingerprints that
differ in two bits at most have one in common, so they meet in some shard.
Shards that are still too large are dealt again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.near_duplicates import connected
from cabcarbon.llm.storage import stored

SHINGLE = 3
SEED = 42
#: Bits in which linked fingerprints may differ.
RADIUS = 2
#: Fingerprints of a shard's tree at most.
SHARD = 4096


def fingerprint(text: str | None) -> int:
    """One bit per majority over the hashes of all three-word shingles, repeats
    included; fewer words make up one shingle, and no words give 0."""
    # Bytes are lower-cased and split as ASCII, whatever else the text holds.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[min(SHINGLE, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fingerprint": np.array([fingerprint(t) for t in b["text"]], np.int64)})

    return docs.select("doc_id", "text").mapInPandas(read, "doc_id long, fingerprint long")


class Tree:
    """Fingerprints by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> list[int]:
        """Numbers of the earlier values within ``RADIUS``; then adds the new one."""
        near, open_ = [], [0] if self.values else []
        while open_:
            at = open_.pop()
            apart = (self.values[at] ^ value).bit_count()
            if apart <= RADIUS:
                near.append(at)
            open_ += [c for d, c in self.children[at].items() if abs(d - apart) <= RADIUS]
        at = 0
        while self.values:
            parent, at = at, self.children[at].get((self.values[at] ^ value).bit_count(), -1)
            if at < 0:
                self.children[parent][(self.values[parent] ^ value).bit_count()] = len(self.values)
                break
        self.values.append(value)
        self.children.append({})
        return near


def links_within(values: list[int]) -> list[tuple[int, int]]:
    """As few links as join all fingerprints of a shard that belong together."""
    tree, group, links = Tree(), list(range(len(values))), []

    def first(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for i, value in enumerate(values):
        for other in tree.add(value):
            if first(other) != first(i):
                group[first(i)] = first(other)
                links.append((i, other))
    return links


def parts_of(mask: int) -> list[int]:
    """``mask`` with each of three parts of the bits that it lacks."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[k::RADIUS + 1]) for k in range(RADIUS + 1)]


def shards(kinds: DataFrame) -> DataFrame:
    """``kinds`` (fingerprint, id) in shards of two to ``SHARD`` rows: adds
    mask and key, the fingerprint's bits under it."""
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    deal = lambda df, masks: df.withColumn("mask", F.explode(masks)).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    masks, out = parts_of(0), None
    rows = deal(kinds, F.array(*[F.lit(signed(m)) for m in masks]))
    while True:
        rows = stored(rows, "dealt-fingerprints")
        sizes = stored(rows.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"), "shard-sizes")
        fit = rows.join(sizes.where(F.col("size") <= SHARD), ["mask", "key"], "left_semi")
        out = fit if out is None else out.unionByName(fit)
        large = sizes.where(F.col("size") > SHARD)
        if large.isEmpty():
            return out
        # Every round fixes a third of the free bits, so that few fingerprints are left to differ.
        under = F.create_map(*[x for m in masks for x in (F.lit(signed(m)), F.array(*[F.lit(signed(p)) for p in parts_of(m)]))])
        rows = deal(rows.join(large, ["mask", "key"], "left_semi").select("fingerprint", "id", F.col("mask").alias("was")), under[F.col("was")]).drop("was")
        masks = [p for m in masks for p in parts_of(m)]


def near_links(kinds: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of ``kinds`` (fingerprint, id) that join all
    fingerprints within ``RADIUS``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = np.empty((0, 4), np.int64)
        for b in batches:
            rows = np.concatenate([left, b[["mask", "key", "fingerprint", "id"]].to_numpy(np.int64)])
            # The last shard may go on in the next batch.
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            *whole, left = np.split(rows, cuts)
            yield links(whole)
        yield links([left])

    def links(shards: list[np.ndarray]) -> pd.DataFrame:
        found = [[rows[i, 3], rows[j, 3]] for rows in shards for i, j in links_within(rows[:, 2].astype(np.uint64).tolist())]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    return shards(kinds).repartition("mask", "key").sortWithinPartitions("mask", "key").mapInPandas(read, "a long, b long")


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """Links documents whose fingerprints differ in two bits at most.

    ``docs`` has doc_id and text. Returns one row per input row: doc_id,
    fingerprint (long) and component_id, the smallest doc_id reachable over
    links. Null, empty and blank texts share fingerprint 0 and are linked like
    any others. Rows that share a doc_id count as one document of several
    texts; rows with a null doc_id are grouped with their like, too.
    """
    rows = stored(fingerprints(docs), "fingerprints")
    kinds = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-kinds")
    groups = connected(near_links(kinds.where("id IS NOT NULL"))).withColumnRenamed("node", "id")
    kinds = kinds.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(kinds, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and its group."""
    found = group_by_fingerprint(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
