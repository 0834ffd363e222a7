"""Mixes sources to target weights along a curriculum.

Every source has a weight that changes over the training run. Integrated over
the run, the weights give each source's target number of words; inverting the
integral tells at which time of the run a given word of the source is due. So
each document gets its training positions from the words that come before it
in its source, and sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.llm.storage import WORD, stored

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MAX_REPEATS = 2
#: Relative change of a source's weight from the middle of the run to its end.
RAMPS = (-0.5, 0.0, 0.5)
#: Parts into which each source is cut, so that no task sees a whole source.
PARTS = 1024


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: int,
                   ramps: Sequence[float]) -> DataFrame:
    """Words wanted of each source: source, source_size, target, ramp.

    ``sizes`` has source and source_size. Targets share ``budget`` times all
    words by weight. A source gives at most ``max_repeats`` times its size;
    what it can't give is shared anew among the others.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    n = F.row_number().over(by_name) - 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (n % len(values) + 1).cast("int"))
    fill = everything.orderBy("full_at", "n")
    left = F.col("wanted") - F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sizes.withColumns({
            "n": n, "weight": pick(weights), "ramp": pick(ramps),
            "most": F.col("source_size") * float(max_repeats),
            "wanted": F.sum("source_size").over(everything) * F.lit(float(budget)),
        })
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", left / open_weight)
        .withColumn("level", F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "n", "level"))).over(everything)["level"])
        .select("source", "source_size", "ramp",
                F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                max_repeats: int = MAX_REPEATS, ramps: Sequence[float] = RAMPS) -> DataFrame:
    """What the mix takes of each document, and when.

    ``docs`` has doc_id, source and either text or a long ``words``. Returns
    one row per input row: document (struct of all its columns), size,
    source_size, target, taken (words, repeats counted) and positions (times
    from 0 to 1, one for each reading of the document). The last document that
    a source needs may be taken in part. Documents without words (null, empty
    or blank text) have size 0, are never taken and have no positions. A null
    source is a source of its own; an empty table gives an empty mix.
    """
    words = F.col("words").cast("long") if "words" in docs.columns and "text" not in docs.columns else word_count(F.col("text"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.col("source"), words.alias("size"),
                       F.xxhash64("doc_id").alias("order"), F.col("doc_id").alias("key"))
    rows = rows.withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, budget, max_repeats, ramps)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0))).alias("p").join(
        targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))
    ).select(F.col("p.source").alias("of"), F.col("part").alias("in_part"), "part_start", "source_size", "target", "ramp")

    inside = Window.partitionBy("source", "part").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    ).withColumn("start", F.col("start") + F.col("part_start"))

    readings = [F.col("start") + F.lit(k) * F.col("source_size") for k in range(max_repeats)]
    takes = [F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - at)) for at in readings]
    # The weight 1 + ramp * (2 t - 1), integrated up to t, is due = t + ramp * (t * t - t); solved for t:
    flat = 1 - F.col("ramp")
    due = lambda at: at / F.col("target")
    when = lambda at: 2 * due(at) / (flat + F.sqrt(flat * flat + 4 * F.col("ramp") * due(at)))
    positions = F.filter(F.array(*[F.when(t > 0, F.when(at == 0, F.lit(0.0)).otherwise(when(at))) for at, t in zip(readings, takes)]), lambda t: t.isNotNull())
    return placed.select("document", "size", "source_size", "target", sum(takes[1:], takes[0]).cast("long").alias("taken"), positions.alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents as the training run reads them, range-sorted by position;
    one that is read twice stands there twice. Has the documents' own columns."""
    at = mixed.select("document", F.explode("positions").alias("position"))
    return at.orderBy("position", F.col("document.doc_id")).select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in training order."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "mix-sizes")
    first = F.try_element_at("positions", F.lit(1))
    return (
        mix_sources(sizes)
        .select("document.doc_id", "size", "source_size", "target", "taken", first.alias("first_position"))
        .orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
    )
