"""Exact ranks and running totals that stay parallel when one group is huge.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every
row of a key to one task. When a single service or class holds a third of the
data that task becomes the whole job. These helpers split each key into range
buckets of the ordering: a window runs inside each (key, bucket), per-bucket
totals are prefix-summed over a small table, and the offset is added back.
The bucket expression must be monotone in the ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def default_bucket_count(spark: SparkSession) -> int:
    return max(16, 4 * spark.sparkContext.defaultParallelism)


def range_bucket(df: DataFrame, col: str, n_buckets: int) -> Column:
    """Equal-width buckets of a numeric column between its minimum and maximum.

    Only the two scalars are computed up front; the bucket expression itself is
    evaluated on the executors.
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return F.lit(0)
    width = max(1, -(-(int(hi) - int(lo) + 1) // n_buckets))
    return F.floor((F.col(col) - F.lit(int(lo))) / F.lit(width)).cast("int")


def hash_prefix_bucket(hex_col: Column, digits: int = 3) -> Column:
    """Bucket of a uniformly distributed hex digest by its leading digits."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("int")


def running_totals(df: DataFrame, part: list[str], order: list[Column], bucket: Column,
                   sums: dict[str, Column] | None = None,
                   ordinal: str = "ordinal") -> DataFrame:
    """Add an exact 1-based ``ordinal`` per ``part`` in ``order`` and inclusive
    running sums of each expression in ``sums`` (named by its key).

    Equivalent to ``row_number()`` and ``sum().over(rows unbounded preceding)``
    partitioned by ``part`` alone, but the window runs per (part, bucket).
    """
    sums = sums or {}
    b = "__bucket"
    df = df.withColumn(b, bucket)
    for name, c in sums.items():
        df = df.withColumn(f"__v_{name}", c)
    local_w = Window.partitionBy(*part, b).orderBy(*order)
    run_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("__rn", F.row_number().over(local_w))
    for name in sums:
        local = local.withColumn(f"__cs_{name}", F.sum(f"__v_{name}").over(run_w))

    totals = df.groupBy(*part, b).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in sums])
    before = Window.partitionBy(*part).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, b,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"),
        *[F.sum(f"__t_{name}").over(before).alias(f"__off_{name}") for name in sums])

    # Null-safe: a null key is a group of its own.
    renamed = offsets.select(*[F.col(c).alias(f"__k_{c}") for c in part], *offsets.columns[len(part):])
    rb = renamed.withColumnRenamed(b, "__kb")
    cond = [local[c].eqNullSafe(rb[f"__k_{c}"]) for c in part] + [local[b] == rb["__kb"]]
    out = local.join(rb, on=cond, how="inner").drop(*[f"__k_{c}" for c in part], "__kb")
    out = out.withColumn(ordinal, (F.col("__rn") + F.col("__off")).cast("bigint"))
    for name in sums:
        off = F.col(f"__off_{name}")
        cs = F.col(f"__cs_{name}")
        out = out.withColumn(name, F.when(off.isNull(), cs).otherwise(cs + off))
    drop = [b, "__rn", "__off"] + [f"__{p}_{name}" for name in sums for p in ("v", "cs", "off")]
    return out.drop(*drop)
