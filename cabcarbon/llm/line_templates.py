"""Drops lines that recur across documents, whatever their variable fields hold.

Lines run down a tree of fixed depth: by their number of words, then by their
leading words. The rest of a line is cut into parts. Lines of a leaf share a
template if most parts are the same at the same places; the others hold
variable fields. Whether two lines share one depends on nothing but the two.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored

#: Leading words that lead to a leaf.
DEPTH = 3
#: A template recurs if it stands in two documents and its fixed words, counted
#: in every document, come to this many. So short lines need more documents.
EVIDENCE = 20
#: Share of words without digits in a line at least, or it has no template.
CONSTANT = 0.6
#: Parts of the rest of a line, and how many a template has at least. So three
#: variable fields, wherever they are, leave enough of them.
PARTS, FIXED_PARTS = 7, 4
#: Share of all words that its fixed parts and leading words hold at least.
#: Words around a variable field don't count, although they may be the same.
FIXED = 0.5


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with at least one word: its place, leaf and content, where
    "0" stands for each word with a digit, as these count as variable.

    ``size`` is the number of fixed words, or 0 if they are too few for a
    template. ``copy`` stands for a line with digits as it is written. ``parts``
    has a hash of each part and the number of its fixed words.
    """
    # Only rare white space needs the slower replacement; then single spaces part all words.
    text = F.when(F.col("text").rlike(r"[\t\r\f\x0B]|  "), F.regexp_replace("text", r"[ \t\r\f\x0B]+", " ")).otherwise(F.col("text"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split(text, "\n")).alias("line", "written"))
    lines = lines.withColumn("written", F.trim("written")).where("written != ''")
    lines = lines.withColumn("content", F.when(F.col("written").rlike("[0-9]"), F.regexp_replace("written", "[^ 0-9]*[0-9][^ ]*", "0")).otherwise(F.col("written")))
    count = lambda c: F.char_length("content") - F.char_length(F.replace(F.col("content"), F.lit(c), F.lit("")))
    lines = lines.withColumns({"words": count(" ") + 1, "variable": count("0")})
    fixed = F.col("words") - F.col("variable")
    # Equal figures can stand for different things, so a line needs a letter to be a copy.
    copy = F.when((F.col("variable") > 0) & F.col("written").rlike(r"\p{L}"), F.struct(F.xxhash64("written").alias("template"), F.col("words").alias("size")))
    lines = lines.select("doc_id", "text_key", "line", F.when(fixed >= CONSTANT * F.col("words"), fixed).otherwise(0).alias("size"), copy.alias("copy"), "words", "variable",
                         F.xxhash64("words", F.substring_index("content", " ", DEPTH)).alias("leaf"), F.xxhash64("content").alias("template"),
                         F.transform(F.split("content", " "), lambda w: F.xxhash64(w)).alias("each"))
    start = lambda k: (DEPTH + F.floor(k * F.greatest(F.col("words") - DEPTH, F.lit(0)) / PARTS)).cast("int")
    part = lambda k: F.slice("each", start(k) + 1, start(k + 1) - start(k))
    count = lambda k: F.when(F.col("variable") == 0, start(k + 1) - start(k)).otherwise(F.size(F.array_remove(part(k), F.xxhash64(F.lit("0")))))
    parts = F.array(*[F.struct(F.xxhash64(part(k)).alias("hash"), count(k).alias("fixed")) for k in range(PARTS)])
    return lines.select("doc_id", "text_key", "line", "size", "copy", "leaf", "template", "words", F.when(F.col("size") > 0, parts).alias("parts"))


def _recurring(lines: DataFrame) -> DataFrame:
    """Templates in enough documents, with the first line that has each."""
    each = lines.where("size > 0").groupBy("template", "doc_id").agg(F.max("size").alias("size"), F.min(F.struct("text_key", "line")).alias("at"))
    found = each.groupBy("template").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min(F.struct("doc_id", "at")).alias("first"))
    return found.where((F.col("n") >= 2) & (F.col("size") >= EVIDENCE)).select("template", "first")


def _wordings(lines: DataFrame) -> DataFrame:
    """Every different line of a leaf that holds several: its parts, the first
    place and last document that have it, and the number of documents."""
    lines = lines.where("size > 0")
    leaves = lines.groupBy("leaf").agg(F.min("template").alias("least"), F.max("template").alias("most")).where("least != most")
    each = lines.join(leaves.select("leaf"), "leaf").groupBy("leaf", "template", "doc_id").agg(
        F.min(F.struct("text_key", "line")).alias("at"), F.first(F.struct("size", "words", "parts")).alias("of"))
    return each.groupBy("leaf", "template").agg(
        F.count("*").alias("docs"), F.min(F.struct("doc_id", "at")).alias("own"), F.max("doc_id").alias("last"), F.first("of").alias("of")
    ).select("leaf", "template", "docs", "own", "last", "of.*")


def _general(wordings: DataFrame) -> DataFrame:
    """Lines that share a recurring template with variable fields: template,
    first (its earliest place) and own (false if the template begins in another line)."""
    parts = wordings.select("leaf", "template", F.posexplode("parts").alias("k", "part"))
    parts = parts.select("template", F.xxhash64("leaf", "k", "part.hash").alias("key"))
    shared = parts.groupBy("key").agg(F.min("template").alias("least"), F.max("template").alias("most")).where("least != most")
    # Few lines have enough parts in common with any others; only these get a key for every choice of parts.
    some = parts.join(shared.select("key"), "key").groupBy("template").count().where(F.col("count") >= FIXED_PARTS).select("template")
    choices = [F.array(*map(F.lit, kept)) for n in range(FIXED_PARTS, PARTS) for kept in combinations(range(PARTS), n)]
    add = lambda indexes: F.aggregate(indexes, F.lit(0), lambda total, k: total + F.col("parts")[k]["fixed"])
    leading = F.col("size") - add(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    keys = F.transform(F.array(*choices), lambda kept: F.struct(
        F.xxhash64("leaf", kept, F.transform(kept, lambda k: F.col("parts")[k]["hash"])).alias("key"), (leading + add(kept)).alias("fixed")))
    lines = wordings.join(some, "template").select("template", "docs", "own", "last", "words", F.explode(keys).alias("k"))
    lines = stored(lines.select("*", "k.*").where(F.col("fixed") >= FIXED * F.col("words")).drop("k", "words"), "line-keys")
    found = lines.groupBy("key").agg(F.min("own").alias("first"), F.max("last").alias("last"), F.sum(F.col("docs") * F.col("fixed")).alias("size"),
                                     F.min("template").alias("least"), F.max("template").alias("most"))
    found = found.where((F.col("least") != F.col("most")) & (F.col("first.doc_id") < F.col("last")) & (F.col("size") >= EVIDENCE))
    own = F.col("own") == F.col("first")
    return lines.join(found.select("key", "first"), "key").groupBy("template").agg(F.min("own").alias("first"), F.min(own).alias("own"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Removes lines whose template stands in several documents.

    ``docs`` has doc_id and text. Returns one row per input row: doc_id,
    n_lines, n_dropped and text without the dropped lines. The first line of a
    template, in the document with the smallest doc_id, stays, so a group of
    copies keeps one whole text. Null texts stay null and have no lines; blank
    lines and lines of figures without a letter always stay.
    """
    lines = stored(_lines(docs), "lines")
    place = ["doc_id", "text_key", "line"]
    equal = lines.select(*place, "template", "size").union(lines.where("copy IS NOT NULL").select(*place, "copy.*"))
    general = stored(_general(stored(_wordings(lines), "wordings")), "general-templates")
    # A line that begins a template stays; all other lines of the template go.
    firsts = _recurring(equal).withColumn("own", F.lit(True)).unionByName(general)
    firsts = firsts.groupBy("template").agg(F.min("first").alias("first"), F.min("own").alias("own"))
    here = F.struct("doc_id", F.struct("text_key", "line").alias("at"))
    drop = equal.join(firsts, "template").where(~F.col("own") | (here != F.col("first"))).select(*place)
    drop = drop.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text")).agg(F.collect_set("line").alias("drop"))
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(drop, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text")), "left")
    left = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("drop", i))
    return rows.select("doc_id", F.coalesce(F.when(F.col("text").isNotNull(), F.size(F.split("text", "\n"))), F.lit(0)).alias("n_lines"),
                       F.coalesce(F.when(F.col("drop").isNotNull(), F.size("drop")), F.lit(0)).alias("n_dropped"),
                       F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones."""
    return drop_recurring_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
