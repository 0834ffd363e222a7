"""Finds secrets in every version of every text, scanning each text once.

Texts are addressed by their content. A ledger keeps what the rules of a given
version found in a blob, so that a run scans only blobs which those rules
haven't seen, whatever the number of paths or versions that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.llm.storage import new_folder

#: Kind of secret: pattern, group that holds the secret, its least number of characters.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RULE_VERSION = 1
LEDGER_SCHEMA = "blob string, findings array<struct<start:int,kind:int,end:int>>, rule_version int"


def spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Where ``pattern`` matches, left to right: the pieces between the matches
    and the matches themselves add up to the offsets."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    held = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length) if group else found
    each = F.arrays_zip(gaps.alias("gap"), found.alias("size"), held.alias("held"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("out"))

    def add(state: Column, x: Column) -> Column:
        at = state["at"] + x["gap"]
        end = at + F.coalesce(x["size"], F.lit(0))
        span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["held"] >= least, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(each, start, add)["out"]).otherwise(start["out"])


def scan_history(versions: DataFrame, ledger_dir: str, rule_version: int = RULE_VERSION) -> DataFrame:
    """Findings for every row of ``versions``, which has path and text.

    Scans blobs that the ledger doesn't hold for ``rule_version``, adds them to
    it and returns path, blob and findings (start, kind as its place in
    ``RULES``, end; code points, end exclusive; sorted), one row per input row.
    A null text counts as empty. An unfinished run leaves the ledger as it was;
    the next one scans the same blobs.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    blobs = versions.select("path", F.sha2(text, 256).alias("blob"), text.alias("text"))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_dir)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir).where(F.col("rule_version") == rule_version)
    new = blobs.select("blob", "text").join(ledger.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    found = F.concat(*[spans(F.col("text"), *rule, kind) for kind, rule in enumerate(RULES.values())])
    new.select("blob", F.sort_array(found).alias("findings"), F.lit(rule_version).alias("rule_version")).write.mode("append").parquet(ledger_dir)

    spark.catalog.refreshByPath(ledger_dir)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir).where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return blobs.select("path", "blob").join(ledger.select("blob", "findings"), "blob", "left").select("path", "blob", F.coalesce("findings", none).alias("findings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("path"), "text")
    found = scan_history(docs, new_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    name = lambda kind: F.element_at(F.array(*map(F.lit, RULES)), kind + 1)
    text = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", name(x["kind"]), x["start"], x["end"])), ",")
    return found.select(F.col("path").alias("doc_id"), *[count(k).alias(f"n_{kind}") for k, kind in enumerate(RULES)],
                        F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))
