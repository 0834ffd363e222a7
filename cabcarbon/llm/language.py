"""Identifies languages with error-correcting output codes.

Every language has a codeword. For each of its bits one binary classifier over
hashed letter n-grams tells on which side a text lies. The codeword with the
least loss against all of them wins, so a few wrong bits do no harm; close
calls are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored

#: Hashed n-grams that a classifier knows.
FEATURES = 1 << 14
#: Documents of each language to learn from at most.
SAMPLE = 1500
#: Bits of a codeword.
BITS = 31
#: A lead of the winning codeword, as a share of all probability, below which a text is ambiguous.
CLEAR = 0.2
UNKNOWN = "und"

#: ASCII but for letters becomes a space.
PLAIN = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def held_out(doc_id: Column) -> Column:
    """Documents whose language is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def ngrams(text: str) -> np.ndarray:
    """Hashed runs of two, three and four bytes of the lower-cased letters."""
    b = np.frombuffer(b" ".join([b"", *text.lower().encode("utf-8", "replace").translate(PLAIN).split(), b""]), np.uint8).astype(np.uint32)
    two = b[:-1] | b[1:] << np.uint32(8)
    three = two[:-1] | b[2:] << np.uint32(16)
    four = three[:-1] | b[3:] << np.uint32(24)
    mixed = [(g ^ np.uint32(n)) * np.uint32(2654435761) for n, g in ((2, two), (3, three), (4, four))]
    return (np.concatenate(mixed) >> np.uint32(18)).astype(np.int64)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages: every way to split them
    in two where those are few, else the random splits that lie furthest apart."""
    if n < 2:
        return np.ones((n, 0))
    if 2 ** (n - 1) - 1 <= BITS:
        return np.array([[1 if not i or split >> (i - 1) & 1 else -1 for split in range(2 ** (n - 1) - 1)] for i in range(n)])
    rng = np.random.default_rng(7)
    codes = [rng.choice([-1, 1], (n, BITS)) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * BITS * np.eye(n)))


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its probability, and whether another comes close."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, True
        grams = ngrams(text)
        counts = np.bincount(grams, minlength=FEATURES)
        margins = counts @ self.weights / np.sqrt(len(grams))
        loss = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        p = np.exp(loss.min() - loss)
        p /= p.sum()
        best = int(p.argmax())
        second = np.sort(p)[-2] if len(p) > 1 else 0.0
        return self.languages[best], float(p[best]), bool(p[best] - second < CLEAR)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from ``docs`` (doc_id, text, lang).

    Takes at most ``sample`` documents of each language, picked by a hash of
    their id. Rows with null text or lang are left out. Every language that is
    left is learned; n-grams are counted and weighed in Spark, so that only one
    row per language and one per n-gram reach the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count()
    # A hash first thins out large languages to little more than the sample, so that none fills a task.
    order = F.xxhash64("doc_id")
    draw = F.pmod(order, F.lit(1 << 40)) / (1 << 40)
    some = known.select("lang", order.alias("order"), draw.alias("draw")).join(sizes, "lang").where(F.col("draw") * F.col("count") < 1.5 * sample)
    some = some.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order"))).where(F.col("n") <= sample)
    last = some.groupBy("lang").agg(F.max("order").alias("last"), F.max("count").alias("count"))
    rows = known.join(last, "lang").where((order <= F.col("last")) & (draw * F.col("count") < 1.5 * sample)).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                total[lang] = total.get(lang, 0) + np.bincount(ngrams(text), minlength=FEATURES)
        for lang, n in total.items():
            at = n.nonzero()[0]
            yield pd.DataFrame({"lang": lang, "gram": at, "n": n[at]})

    counts = stored(rows.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-ngrams")
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    codes = codewords(len(languages))
    if not codes.shape[1]:
        return Model(languages, codes, np.zeros((FEATURES, 0)))
    # A language's rate of an n-gram is (n + 1) / (total + FEATURES); each side of a bit takes the mean of its languages.
    share = np.array([1 / (totals[lang] + FEATURES) for lang in languages])
    sides = [(codes == side) * share[:, None] / (codes == side).sum(axis=0) for side in (1, -1)]
    each = counts.sparkSession.createDataFrame([(lang, *map(np.ndarray.tolist, row)) for lang, *row in zip(languages, *sides)], "lang string, for array<double>, against array<double>")
    sums = [F.sum(F.col("n") * F.col(side)[k]).alias(f"{side}_{k}") for side in ("for", "against") for k in range(codes.shape[1])]
    seen = counts.join(each, "lang").groupBy("gram").agg(*sums).toPandas()
    rates = np.tile(np.concatenate([side.sum(axis=0) for side in sides]), (FEATURES, 1))
    rates[seen["gram"]] += seen.drop(columns="gram").to_numpy()
    weights = np.log(rates[:, :codes.shape[1]]) - np.log(rates[:, codes.shape[1]:])
    return Model(languages, codes, weights)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Predicts the language of ``docs`` (doc_id, text): one row per input row
    with doc_id, lang_pred, score and ambiguous. A text that is null or has no
    letter is ``und`` with score 0."""

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [model.predict(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found], "ambiguous": [f[2] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
