"""Reproducible samples and splits keyed on a seeded hash of the row id.

The rank key is the lowercase hex MD5 of ``'<seed>:<id>'``: it depends on
neither partitioning nor row order, and any SQL engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiwatch.operators.ranking import hash_prefix_bucket, running_totals


def seeded_hash(key_col: str, seed: int = 42) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))


def sample_exact(df: DataFrame, key_col: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all when fewer).

    ``orderBy().limit()`` plans as a per-partition top-n followed by one small
    merge, so no full sort or shuffle of the input happens.
    """
    if n <= 0:
        return df.limit(0)
    h = "__sample_hash"
    return (df.withColumn(h, seeded_hash(key_col, seed))
            .orderBy(F.col(h), F.col(key_col)).limit(n).drop(h))


def class_quotas(df: DataFrame, class_col: str, test_size: float = 0.2) -> DataFrame:
    """Test-row quota per class: floor share, remainder to the largest fractions.

    With ``test_size = 1/k`` the floor is ``n_c div k`` and the fractional part is
    ``(n_c mod k) / k``, so the arithmetic is exact integer arithmetic.
    """
    k = round(1 / test_size)
    if abs(1 / k - test_size) > 1e-12:
        raise ValueError("test_size must be the reciprocal of an integer")
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_c"))
    total = F.sum("n_c").over(_whole())
    ranked = (counts
              .withColumn("base", F.floor(F.col("n_c") / k).cast("bigint"))
              .withColumn("rem", (F.col("n_c") % k).cast("bigint"))
              .withColumn("target", F.ceil(total / F.lit(k)).cast("bigint"))
              .withColumn("spare", F.col("target") - F.sum("base").over(_whole()))
              .withColumn("order", F.row_number().over(
                  _whole().orderBy(F.desc("rem"), F.col(class_col).asc_nulls_first()))))
    return ranked.select(
        class_col, "n_c",
        (F.col("base") + F.when((F.col("order") <= F.col("spare")) & (F.col("rem") > 0), 1)
         .otherwise(0)).cast("bigint").alias("quota"))


def _whole():
    from pyspark.sql import Window
    # The class-count table has one row per class, so an unpartitioned window is cheap.
    return Window.partitionBy(F.lit(1))


def stratified_split(df: DataFrame, key_col: str, class_col: str, test_size: float = 0.2,
                     seed: int = 42, bucket_digits: int = 3) -> DataFrame:
    """Seeded split that keeps each class's share; adds ``split`` = test or train.

    Ranks inside a class are exact but computed per (class, hash bucket), so a
    dominant class does not collapse onto one task.
    """
    quotas = class_quotas(df, class_col, test_size)
    h = seeded_hash(key_col, seed)
    ranked = running_totals(
        df.withColumn("__h", h), part=[class_col],
        order=[F.col("__h"), F.col(key_col)],
        bucket=hash_prefix_bucket(F.col("__h"), bucket_digits), ordinal="__rank")
    q = quotas.select(F.col(class_col).alias("__class"), "quota")
    joined = ranked.join(q, on=ranked[class_col].eqNullSafe(q["__class"]), how="inner") \
        .drop("__class")
    return (joined
            .withColumn("split", F.when(F.col("__rank") <= F.col("quota"), "test").otherwise("train"))
            .drop("__h", "__rank", "quota"))
