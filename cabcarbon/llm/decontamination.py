"""Finds benchmark passages in training documents by winnowing.

Texts are cut into k-grams of words. Of every window of consecutive k-grams
only the smallest hash is kept as a fingerprint, so two texts that share a long
enough span also share a fingerprint. Fingerprints of documents and benchmark
items are joined first; only around hits are the spans themselves compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.storage import ascii_lower, stored

#: Letters, digits and everything beyond ASCII make up words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a span that counts as copied, and of a k-gram.
SPAN = 10
GRAM = 5


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _next(values: Column, i: Column, n: int) -> list[Column]:
    return [F.get(values, i + k) for k in range(1, n)]


def with_fingerprints(df: DataFrame, spans: list[int]) -> DataFrame:
    """Adds word_hashes and, for each span length, the fingerprint of every
    span as minima_<length>. Needs a column words."""
    df = df.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    for n in spans:
        gram = min(GRAM, n)
        grams = F.transform(F.slice("word_hashes", F.lit(1), F.greatest(F.size("words") - gram + 1, F.lit(0))),
                            lambda h, i: F.xxhash64(F.lit(n), h, *_next(F.col("word_hashes"), i, gram)))
        df = df.withColumn(f"grams_{n}", grams)
        low = lambda h, i: F.least(h, *_next(F.col(f"grams_{n}"), i, n - gram + 1)) if n > gram else h
        df = df.withColumn(f"minima_{n}", F.transform(F.slice(f"grams_{n}", F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(0))), low))
    return df


def span_keys(n: int, i: Column) -> list[Column]:
    """Two independent hashes of the n words from place i on, 128 bits together."""
    span = F.array_join(F.slice("words", i + 1, n), " ")
    return [F.xxhash64(span), F.xxhash64(F.lit(n), span, F.lit("span"))]


def benchmark_spans(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """The distinct spans of all items, and their lengths: ``SPAN`` words, or
    the whole of an item that has fewer."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = stored(items.withColumn("length", F.least(F.size("words"), F.lit(SPAN))), "benchmark-words")
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    none = items.sparkSession.createDataFrame([], "a long, b long, fingerprint long, item_ids array<string>")
    parts = [none]
    for n in lengths:
        own = stored(with_fingerprints(items.where(F.col("length") == n), [n]).select("item_id", "words", f"minima_{n}"), "benchmark-minima")
        own = own.select("item_id", "words", F.posexplode(f"minima_{n}").alias("i", "fingerprint"))
        a, b = span_keys(n, F.col("i"))
        parts.append(own.select(a.alias("a"), b.alias("b"), "fingerprint", F.col("item_id").cast("string").alias("item_id"))
                     .groupBy("a", "b").agg(F.first("fingerprint").alias("fingerprint"), F.collect_set("item_id").alias("item_ids")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return stored(out, "benchmark-spans"), lengths


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document stands in a benchmark item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns one
    row per distinct (doc_id, text): doc_id, text_key, n_words, n_hit (words
    inside a copied span) and item_ids (strings, sorted). Null and empty texts
    have no words and match nothing. Items without an id still mark words.
    """
    spans, lengths = benchmark_spans(benchmark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    prints = stored(spans.select("fingerprint").distinct(), "benchmark-fingerprints")
    rows = with_fingerprints(docs.select("doc_id", "text_key", words(F.col("text")).alias("words")), lengths)
    kept = F.array_distinct(F.concat(F.array().cast("array<bigint>"), *[F.col(f"minima_{n}") for n in lengths]))
    hits = (
        rows.select("doc_id", "text_key", F.explode(kept).alias("fingerprint")).join(prints, "fingerprint")
        .groupBy("doc_id", "text_key").agg(F.collect_set("fingerprint").alias("hits"))
    )
    hits = stored(hits, "fingerprint-hits").select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "hits")

    near = docs.join(hits, F.col("doc_id").eqNullSafe(F.col("in_doc")) & F.col("text_key").eqNullSafe(F.col("in_text")))
    near = with_fingerprints(near.select("doc_id", "text_key", "hits", words(F.col("text")).alias("words")), lengths)
    parts = []
    for n in lengths:
        at = F.filter(F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0))), lambda i: F.array_contains("hits", F.get(f"minima_{n}", i)))
        a, b = span_keys(n, F.col("i"))
        parts.append(near.select("doc_id", "text_key", "words", F.explode(at).alias("i")).select("doc_id", "text_key", "i", F.lit(n).alias("n"), a.alias("a"), b.alias("b")))
    found = docs.sparkSession.createDataFrame([], "doc_id long, text_key long, i int, n int, a long, b long")
    for p in parts:
        found = found.union(p)
    within = F.flatten(F.collect_set(F.sequence("i", F.col("i") + F.col("n") - 1)))
    found = found.join(spans.select("a", "b", "item_ids"), ["a", "b"]).groupBy("doc_id", "text_key").agg(
        F.size(F.array_distinct(within)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    found = found.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "n_hit", "item_ids")
    sizes = docs.select("doc_id", "text_key", F.coalesce(F.regexp_count(ascii_lower(F.col("text")), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("in_doc")) & F.col("text_key").eqNullSafe(F.col("in_text")), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
