"""Mix sources to target weights without sorting the corpus.

Every source gets a word budget. A document is taken whole, some number of times:
each full pass over the source takes every document once, and what is left of the
budget takes those documents whose hash lies below the source's threshold. The
threshold comes from histograms: words summed by source and hash bucket show which
bucket the budget ends in, and only that bucket is looked at again, in finer buckets,
until it holds a single document.

Null or empty texts have size zero and are taken with zero words. Null sources form a
source of their own, last in order. Rows that repeat an id and a text share a hash, so
they are taken together. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.llm.common import WORD, documents, stored, text_or_empty
from lexiwatch.operators import ranking

#: Hashes have 60 bits, read in five levels of 4,096 buckets.
LEVEL_BITS, LEVELS = 12, 5


def mix_hash(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """60 uniform bits that stay the same from run to run."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), text_or_empty(text_col)), 64 - LEVEL_BITS * LEVELS)


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    Sources in code-point order, null last, get the ``weights`` in turn. Together they
    share ``share`` times all words; none gets more than ``most`` times its own, and
    what is cut off there is shared again by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranged = stored(totals.repartitionByRange(F.col("source").asc_nulls_last())
                    .withColumn("range", F.spark_partition_id()), "mix_sources")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("ordinal") - 1) % len(weights) + 1).cast("int"))
    weighted = stored(ranking.running_totals(ranged, [], [F.col("source").asc_nulls_last()], F.col("range"))
                      .select("source", "source_size", turn.cast("bigint").alias("weight"),
                              (F.col("source_size") * most).alias("cap")), "mix_weights")
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.lit(level) * F.col("weight")
        now = weighted.agg(F.sum("source_size").alias("words"), F.count_if(capped).alias("full"),
                           F.sum(F.when(capped, F.col("cap"))).alias("spent"),
                           F.sum(F.when(~capped, F.col("weight"))).alias("open")).first()
        if now.full == full or not now.open:
            break
        full = now.full
        level = (share * now.words - (now.spent or 0)) / now.open
    return weighted.select("source", "source_size",
                           F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mix_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``passes`` and ``threshold`` to ``targets``: how often every document of the
    source is taken, and the hash below which documents are taken once more.

    ``sizes`` has (source, hash, size) per document and should be stored, since each
    level reads it again.
    """
    plan = targets.withColumn("passes", F.when(F.col("source_size") > 0,
                                               F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    cut = plan.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("need"),
                      F.lit(0).cast("bigint").alias("prefix")).where("need > 0")
    done = None
    for level in range(1, LEVELS + 1):
        bits = LEVEL_BITS * (LEVELS - level)
        inside = sizes.where("size > 0").alias("s").join(
            cut.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source"))
            & (F.shiftright("s.hash", bits + LEVEL_BITS) == F.col("c.prefix")))
        buckets = inside.groupBy("s.source", F.shiftright("s.hash", bits).alias("prefix")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last"),
            F.first("need").alias("need"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("prefix"))
        found = stored(
            buckets.withColumn("upto", so_far).where("upto >= need and upto - words < need")
            .select("source", "prefix", "words", "first", "last",
                    (F.col("need") - F.col("upto") + F.col("words")).alias("need")), "mix_cut")
        single = (F.col("first") == F.col("last")) | F.lit(level == LEVELS)
        # the last document goes in when that brings the source nearer to its target
        ends = found.where(single).select(
            "source", (F.col("first") + F.when(F.col("need") * 2 >= F.col("words"), 1).otherwise(0)).alias("threshold"))
        done = ends if done is None else done.unionByName(ends)
        cut = found.where(~single).select("source", "need", "prefix")
        if cut.isEmpty():
            break
    return (plan.alias("p").join(done.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source")), "left")
            .select("p.*", F.coalesce("d.threshold", F.lit(0)).alias("threshold")))


def times_taken(hash_col: str = "hash") -> Column:
    return F.col("passes") + F.when(F.col(hash_col) < F.col("threshold"), 1).otherwise(0)


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
             most: int = 2) -> tuple[DataFrame, DataFrame]:
    """(document sizes, plan per source) of a mix of ``docs`` (doc_id, text, source)."""
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), mix_hash().alias("hash")), "mix_sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix_targets")
    return sizes, stored(mix_thresholds(sizes, targets), "mix_plan")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    _, plan = plan_mix(docs, **options)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), mix_hash().alias("hash"))
    return (rows.join(plan, F.col("row.source").eqNullSafe(plan["source"]))
            .select("row", F.explode(F.array_repeat(F.lit(1), times_taken().cast("int")))).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 3:1:2 mix of one and a half times the corpus takes from each document."""
    sizes, plan = plan_mix(documents(spark, data_dir))
    return (sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken()).cast("bigint").alias("taken"), "s.source"))
