"""Exact top-k search over a bit-sliced index.

Vectors become whole numbers. The index holds them column by column in bits:
slice b of attribute d has a bit for every row. Bitmap adders sum up the slices
that a query's numbers select, so the scores of all rows of a block come out in
slices as well. From the most significant one down, these split the rows into
those surely among the best, those surely not, and the boundary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored

SCALE = 1024
TOP = 10
#: Every row whose id is divisible by this is a query.
EVERY = 100
#: Rows of a block of the index, and queries that are held against it at once, at most.
BLOCK, QUERIES = 1 << 16, 1 << 12
#: Least rows for which a smaller block pays, where cores would idle otherwise.
SMALL = 1 << 12


class SlicedIndex:
    """The bit slices of a block of whole-numbered vectors (rows x attributes)."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = int(values.min(initial=0))
        self.width = max(1, int(values.max(initial=0) - self.low).bit_length())
        raised = (values - self.low).T
        self.slices = [[self._packed(row >> b & 1) for b in range(self.width)] for row in raised]
        self.every = self._packed(np.ones(len(values), np.int64))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        out = np.zeros(-(-len(bits) // 64) * 8, np.uint8)
        packed = np.packbits(bits.astype(np.uint8), bitorder="little")
        out[:len(packed)] = packed
        return out.view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the inner product plus a constant, least significant first.

        A negative number of the query takes the complement of its attribute, so
        that only positive amounts are added.
        """
        due: list[list[np.ndarray]] = []
        for q, slices in zip(query.tolist(), self.slices):
            for bit in range(abs(q).bit_length()):
                if abs(q) >> bit & 1:
                    for b, s in enumerate(slices):
                        while len(due) <= bit + b:
                            due.append([])
                        due[bit + b].append(s if q > 0 else ~s)
        out = []
        k = 0
        while k < len(due):
            here = due[k]
            if here and k + 1 == len(due):
                due.append([])
            while len(here) > 2:  # a full adder turns three bitmaps into a sum and a carry
                a, b, c = here.pop(), here.pop(), here.pop()
                ab = a ^ b
                here.insert(0, ab ^ c)
                due[k + 1].append((a & b) | (ab & c))
            if len(here) == 2:
                due[k + 1].append(here[0] & here[1])
                here = [here[0] ^ here[1]]
            out.append(here[0] if here else np.zeros_like(self.every))
            k += 1
        return out

    def top(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best: fewer than ``k`` sure ones and
        all that tie at the boundary."""
        sure, open_ = np.zeros_like(self.every), self.every
        for s in reversed(self.scores(query)):
            more = sure | (open_ & s)
            if int(np.bitwise_count(more).sum()) > k:
                open_ = open_ & s
            else:
                sure, open_ = more, open_ & ~s
        return np.flatnonzero(np.unpackbits((sure | open_).view(np.uint8), bitorder="little"))


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id and values, floor(1024 x) of every component; without vectors
    that are null or hold a null or non-finite component."""
    sound = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(sound).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("values"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def search(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each
    row of ``queries`` but itself; both have vec_id and values.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id. A
    shorter vector counts as filled up with zeros. Every block of queries meets
    every block of the index; only the best of each pair of blocks move on.
    """
    n, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-queries.count() // QUERIES))
    blocks = max(1, -(-n // BLOCK), min(n // SMALL, 2 * cores // parts))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Small groups take long to search, so they mustn't be put together into tasks by their size in bytes.
    dealt = lambda df: df.repartition(2 * blocks * parts, "block", "part").groupBy("block", "part")
    rows = dealt(vectors.select("vec_id", "values", part(blocks).alias("block"), every(parts).alias("part")))
    asked = dealt(queries.select("vec_id", "values", part(parts).alias("part"), every(blocks).alias("block")))

    def best(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            width = max(held["values"].map(len).max(), asked["values"].map(len).max())
            held = held.sort_values("vec_id")
            ids, index = held["vec_id"].to_numpy(), SlicedIndex(_matrix(held["values"], width))
            for query, vector in zip(asked["vec_id"], _matrix(asked["values"], width)):
                at = index.top(vector, k + 1)
                at = at[ids[at] != query]
                score = index.values[at] @ vector
                order = np.lexsort((ids[at], -score))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][order], "score": score[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = rows.cogroup(asked).applyInPandas(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    vectors = stored(whole_numbers(spark.read.parquet(f"{data_dir}/embeddings.parquet")), "whole-vectors")
    return search(vectors.where(F.col("vec_id") % EVERY == 0), vectors)
