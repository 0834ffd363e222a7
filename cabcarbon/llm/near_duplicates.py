"""Groups near-duplicate documents with circulant MinHash.

Two permutations make all coordinates of a signature: the first scatters the
shingles, the second, shifted by another step for each coordinate, ranks them.
Documents that agree on a band of coordinates are candidates. Links are
confirmed on the full shingle sets.

Groups may be huge, so documents of a bucket aren't all compared with each
other: equal sets are one from the start, each of the others is first compared
with the most central document that it meets, and only what is still apart
afterwards is compared across.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored

SHINGLE = 5
#: Links have 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Two sets at the least similarity share none of 36 bands of 5 once in 17,000 times.
BANDS, ROWS = 36, 5
#: One bit of every coordinate weighs candidates. So many may differ: 4.3
#: standard deviations above what the least similarity gives.
DIFFER = 42

_ODD = np.random.default_rng(11).integers(1, 1 << 63, 1 << 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(0x9E3779B1))[:, None]


def _mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that scatters them."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted; all words make up one
    where there are fewer than five."""
    b = np.frombuffer(b" " + (text or "").encode("utf-8", "replace").lower() + b" ", np.uint8)
    gap = (b == 32) | ((b >= 9) & (b <= 13))
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    first, end = edge[::2], edge[1::2]
    if not len(first):
        return np.empty(0, np.uint64)
    at = np.arange(len(b)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(b)]))
    value = np.where(gap, 0, b + 1).astype(np.uint64) * _ODD[at % len(_ODD)] * (np.uint64(2) * (at // len(_ODD)).astype(np.uint64) + np.uint64(1))
    words = _mixed(np.add.reduceat(value, first) + (end - first).astype(np.uint64))
    n = max(1, len(words) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        total += words[k:k + n] * _ODD[k]
    return np.unique(_mixed(total))


def signature(grams: np.ndarray) -> np.ndarray:
    """The coordinates: the least rank of any shingle under each shift."""
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    scattered = (grams >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(scattered), 1024):
        x = scattered[None, part:part + 1024] + _SHIFTS
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """Size, content hash, bands and sketch of each document's shingle set."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        which = np.arange(BANDS, dtype=np.uint64) * _ODD[20]
        for b in batches:
            out = []
            for text in b["text"]:
                grams = shingles(text)
                sig = signature(grams)
                bands = _mixed((sig.reshape(BANDS, ROWS).astype(np.uint64) * _ODD[:ROWS]).sum(axis=1) + which)
                bits = np.packbits(np.r_[(sig * np.uint32(0x9E3779B1)) >> np.uint32(31), np.zeros(-len(sig) % 64, np.uint32)].astype(np.uint8))
                same = np.array([grams.sum(), _mixed(grams * _ODD[9]).sum()], np.uint64)
                out.append((len(grams), *_signed(same), _signed(bands) if len(grams) else [], bits.view(np.int64)))
            yield pd.DataFrame({"doc_id": b["doc_id"], **{c: [o[i] for o in out] for i, c in enumerate(("n", "set_a", "set_b", "bands", "sketch"))}})

    return docs.select("doc_id", "text").mapInPandas(read, "doc_id long, n long, set_a long, set_b long, bands array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["doc_id"], "grams": [_signed(shingles(t)) for t in b["text"]]})

    return docs.select("doc_id", "text").mapInPandas(read, "id long, grams array<long>")


def difference(a: Column, b: Column) -> Column:
    """How many bits of two sketches differ."""
    words = range(-(-BANDS * ROWS // 64))
    return sum((F.bit_count(F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))) for k in words), F.lit(0))


def connected(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node and component, the
    smallest node that it reaches. Each round hangs nodes onto the smallest
    neighbour of their neighbours until nothing moves."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        low = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        edges = stored(inner.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        mark = now


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (id, component) after ``links`` (a, b) between documents."""
    of = lambda x: components.select(F.col("id").alias(x), F.col("component").alias(f"{x}_in"))
    joined = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b"))
    to = connected(joined).select(F.col("node").alias("component"), F.col("component").alias("to"))
    return stored(components.join(to, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "components")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    one, two = (sets.select(F.col("id").alias(x), F.col("grams").alias(f"{x}_grams")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("a_grams", "b_grams")))
    union = F.size("a_grams") + F.size("b_grams") - F.col("common")
    return both.where(100 * F.col("common") >= SIMILAR * union).select("a", "b")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Links similar documents and names their groups.

    ``docs`` has doc_id and text. Returns one row per input row: doc_id,
    n_shingles and component_id, the smallest doc_id reachable over links.
    Null, empty and blank texts have no shingles and stand alone. Rows that
    share a doc_id count as one document of several texts.
    """
    rows = stored(sketched(docs), "sketches")
    classes = stored(rows.where("n > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "text-classes")
    at = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = at.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    members = stored(at.join(shared, "bucket"), "bucket-members")
    ids = stored(members.select("id").distinct(), "candidates")
    sets = stored(shingle_sets(docs.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")), "shingle-sets")
    facts = stored(classes.select("id", "n", "sketch", "bands").join(ids, "id", "left_semi"), "candidate-sketches")
    components = ids.select("id", F.col("id").alias("component"))
    alike = lambda a, b: (100 * F.least(f"{a}n", f"{b}n") >= SIMILAR * F.greatest(f"{a}n", f"{b}n")) & (difference(F.col(f"{a}sketch"), F.col(f"{b}sketch")) <= DIFFER)

    # The document that shares its buckets with the most others is the likeliest origin of its copies.
    crowd = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    known = stored(members.join(crowd, "bucket").groupBy("id").agg(F.sum("crowd").alias("crowd")), "crowds")
    centres = members.join(known, "id").groupBy("bucket").agg(F.max(F.struct("crowd", "id")).alias("centre"))
    met = members.join(centres, "bucket").where("id != centre.id").groupBy(F.col("id").alias("a"), F.col("centre.id").alias("b")).agg(F.max("centre.crowd").alias("crowd"))
    pairs = met.groupBy("a").agg(F.max(F.struct("crowd", "b")).alias("centre")).select("a", F.col("centre.b").alias("b"))
    components = _merged(components, stored(_confirmed(pairs, sets), "confirmed"))

    # What a bucket still holds apart from its largest group is compared with all of the bucket.
    placed = members.join(components, "id")
    main = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    placed = stored(placed.join(main.select("bucket", "main"), "bucket"), "mixed-members")
    # Half of each hash is enough to rule pairs out; the rest is confirmed on whole ones.
    marks = sets.select("id", F.transform("grams", lambda g: F.shiftright(g, 32).cast("int")).alias("marks"))
    full = placed.join(facts, "id").join(marks, "id").withColumn("earlier", F.slice("bands", F.lit(1), F.col("band")))
    side = lambda df, x: df.select("bucket", *[F.col(c).alias(f"{x}_{c}") for c in ("id", "component", "main", "n", "sketch", "marks", "earlier")])
    new = (F.col("a_component") != F.col("b_component")) & ((F.col("a_component") == F.col("a_main")) | (F.col("a_id") < F.col("b_id")))
    # Two documents may share many buckets; only the first one compares them.
    first = ~F.arrays_overlap("a_earlier", "b_earlier")
    # 100 * common >= SIMILAR * union, written so that the sets are intersected once.
    close = (100 + SIMILAR) * F.size(F.array_intersect("a_marks", "b_marks")) >= SIMILAR * (F.col("a_n") + F.col("b_n"))
    pairs = side(full, "a").join(side(full.where("component != main"), "b"), "bucket").where(new & alike("a_", "b_") & first & close)
    pairs = stored(pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")), "rest-pairs")
    components = _merged(components, stored(_confirmed(pairs, sets), "confirmed"))

    to = classes.select("set_a", "set_b", F.col("id").alias("first")).join(components.withColumnRenamed("id", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    found = rows.join(to, ["set_a", "set_b"], "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce(F.when(F.col("n") > 0, F.col("component_id")), "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document; the first one stays."""
    found = group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
