"""Finds passages that a text repeats back to back, and folds each to one period.

A run is a stretch of words with a period: words that far apart are equal. Its
first two periods are places from which the text goes on alike, as far as the
run reaches, with different words to their left. Such maximal pairs come out of
the tree of common prefixes, built from the deepest interval up. Every interval
lists its places in order with the words to their left. Only neighbours in the
list can be a run's smallest period apart, so the work grows with the text and
not with the pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and periods of a run at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: So long is the common prefix of a run's first two periods at least.
PREFIX = 16
RUNS = "array<struct<start:long,length:long,period:long>>"


def repeats_itself(words: np.ndarray) -> bool:
    """Whether any ``PREFIX`` words stand twice in a text of hashed words."""
    span, size = words, 1
    while size < PREFIX:
        span = ((span[:-size] ^ (span[:-size] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) + span[size:]
        size *= 2
    span = np.sort(span)
    return bool((span[1:] == span[:-1]).any())


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of a text, sorted by what follows them, and how many words
    each one has in common with the next."""
    n = len(words)
    rank = lambda x: np.append(np.unique(x, return_inverse=True)[1] + 1, 0)
    ranks = [rank(words)]
    while ranks[-1].max() < n:
        ahead = ranks[-1][np.minimum(np.arange(n) + (1 << len(ranks) - 1), n)]
        ranks.append(rank(ranks[-1][:n] * (n + 1) + ahead))
    order = np.argsort(ranks[-1][:n])
    common = np.zeros(n - 1, np.int64)
    for k in reversed(range(len(ranks))):
        common += (ranks[k][order[:-1] + common] == ranks[k][order[1:] + common]).astype(np.int64) << k
    return order, common


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, in order."""
    if len(words) < LEAST_WORDS or not repeats_itself(words):
        return []
    before = [None, *words.tolist()]
    periods: dict[tuple[int, int], int] = {}

    def joined(depth: int, some: list[int], others: list[int]) -> list[int]:
        """The places of an interval, whose parts have just ``depth`` words in common."""
        few, many = sorted((some, others), key=len)
        for x in few:
            at = bisect_left(many, x)
            for y in many[max(at - 1, 0):at + 1]:
                first, period = min(x, y), abs(x - y)
                if (LEAST_PERIODS - 1) * period <= depth and depth + period >= LEAST_WORDS and before[first] != before[first + period]:
                    run = first, depth + period
                    periods[run] = min(period, periods.get(run, period))
        for x in few:
            insort(many, x)
        return many

    order, common = common_prefixes(words)
    open_: list[tuple[int, list[int]]] = []
    last = [int(order[0])]
    for depth, place in zip([*common.tolist(), 0], [*order[1:].tolist(), -1]):
        while open_ and open_[-1][0] > depth:
            last = joined(open_[-1][0], open_.pop()[1], last)
        if depth >= PREFIX:
            open_.append((depth, last))
        last = [place]
    return sorted((start, length, period) for (start, length), period in periods.items())


def fold_runs(docs: DataFrame) -> DataFrame:
    """Folds what a text repeats back to back.

    ``docs`` has doc_id and text. Returns one row per input row: doc_id, runs
    (start and period in words, from 0) and text, its words joined by single
    spaces without those that only repeat a run's first period. Null texts stay
    null; these, empty and blank ones have no runs.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            runs, texts = [], []
            for text in b["text"]:
                # Bytes are split at ASCII white space only.
                words = (text or "").encode("utf-8", "replace").split()
                found = find_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period:start + length] = False
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(None if text is None else b" ".join(w for w, k in zip(words, kept) if k).decode() if found else b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": b["doc_id"], "runs": runs, "text": texts})

    return docs.select("doc_id", "text").mapInPandas(read, f"doc_id long, runs {RUNS}, text string")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: its runs in figures, the one with the most periods, and
    checksums of all runs and of the folded text."""
    # Quotients of whole numbers below 2**26 are equal as doubles only if they are equal.
    most = F.array_max(F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda c: F.sha2(F.coalesce(c, F.lit("")), 256)
    return fold_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), digest(lines).alias("runs_sha256"), digest(F.col("text")).alias("collapsed_sha256"))
