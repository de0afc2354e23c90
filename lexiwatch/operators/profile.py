"""Corpus profiling: shape, nulls, duplicates, label balance, lengths, outliers.

Each profile is one aggregation pass (plus at most one small join), with
map-side partial aggregation; quantiles use Spark's exact ``percentile``
(linear interpolation at position (n - 1) * q) or the bounded-error
``approx_percentile`` where the corpus is too large for exact ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.text import code_point_length

QUARTILES = (0.25, 0.5, 0.75)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type, row count and null count (one scan)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col("__rows").alias("row_count"),
                        F.col(f"__null_{i}").alias("null_count"))
               for i, c in enumerate(df.columns)]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select(
        "r.column_name", "r.data_type", F.col("r.row_count").cast("bigint").alias("row_count"),
        F.col("r.null_count").cast("bigint").alias("null_count"))


def duplicate_counts(df: DataFrame, group_col: str, text_col: str = "text",
                     label_col: str = "label") -> DataFrame:
    """Rows minus distinct (text, label) pairs and minus distinct texts, per group.

    Wrapping the values in a struct makes null a countable value (two null texts
    are the same text). The distinct counts are two grouped aggregations that
    shuffle on (group, value) with map-side de-duplication.
    """
    rows = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"))
    pairs = (df.select(group_col, F.struct(text_col, label_col).alias("k")).distinct()
             .groupBy(group_col).agg(F.count(F.lit(1)).alias("distinct_rows")))
    texts = (df.select(group_col, F.struct(text_col).alias("k")).distinct()
             .groupBy(group_col).agg(F.count(F.lit(1)).alias("distinct_texts")))
    return (rows.join(pairs, group_col).join(texts, group_col)
            .select(group_col, F.col("rows").cast("bigint"),
                    (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                    (F.col("rows") - F.col("distinct_texts")).cast("bigint").alias("duplicate_texts")))


def label_distribution(df: DataFrame, group_col: str, label_col: str = "label") -> DataFrame:
    """Count and share of each label value (null included) within each group."""
    from pyspark.sql import Window
    counts = df.groupBy(group_col, label_col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # The grouped table has one row per (group, label value): small by construction.
    total = F.sum("rows").over(Window.partitionBy(group_col))
    return counts.select(group_col, label_col, "rows", (F.col("rows") / total).alias("share"))


def with_length(df: DataFrame, text_col: str = "text", out: str = "length") -> DataFrame:
    return df.where(F.col(text_col).isNotNull()).withColumn(out, code_point_length(F.col(text_col)))


def length_summary(df: DataFrame, group_cols: list[str], length_col: str = "length") -> DataFrame:
    """n, mean, sample std (null for n = 1), min, interpolated quartiles, max per group."""
    x = F.col(length_col)
    q = F.percentile(x, list(QUARTILES))
    return df.groupBy(*group_cols).agg(
        F.count(x).cast("bigint").alias("n"), F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"), F.min(x).cast("bigint").alias("min"),
        q.alias("__q"), F.max(x).cast("bigint").alias("max")).select(
        *group_cols, "n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"), "min",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
        "max")


def length_histogram(spark: SparkSession, df: DataFrame, group_col: str, bins: int = 50,
                     length_col: str = "length") -> DataFrame:
    """Equal-width bins from each group's min to max; every bin appears, empty ones with 0.

    Bin i holds lower <= x < upper; the last bin also holds the maximum. When
    min = max every row is in bin 1.
    """
    x = F.col(length_col)
    bounds = df.groupBy(group_col).agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (df.join(F.broadcast(bounds), group_col)
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
                  F.least(F.floor((x - F.col("lo")) / width).cast("int") + 1, F.lit(bins))))
              .groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = bounds.select(group_col, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo").cast("double")).otherwise(
        F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    upper = F.when(F.col("hi") == F.col("lo"), F.col("lo").cast("double")).otherwise(
        F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    return grid.join(binned, [group_col, "bin"], "left").select(
        group_col, F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def length_outliers(df: DataFrame, group_col: str, length_col: str = "length") -> DataFrame:
    """Rows strictly outside the 1.5 IQR fences: count, share and range per group."""
    x = F.col(length_col)
    fences = df.groupBy(group_col).agg(
        F.percentile(x, [0.25, 0.75]).alias("q"), F.count(x).alias("n")).select(
        group_col, "n",
        (F.col("q")[0] - F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("lower_fence"),
        (F.col("q")[1] + F.lit(1.5) * (F.col("q")[1] - F.col("q")[0])).alias("upper_fence"))
    # One row per group: broadcasting it is bounded by the number of groups.
    flagged = df.join(F.broadcast(fences), group_col).withColumn(
        "out", (x < F.col("lower_fence")) | (x > F.col("upper_fence")))
    return flagged.groupBy(group_col, "lower_fence", "upper_fence", "n").agg(
        F.count_if("out").cast("bigint").alias("outliers"),
        F.min(F.when(F.col("out"), x)).cast("bigint").alias("min_len"),
        F.max(F.when(F.col("out"), x)).cast("bigint").alias("max_len")).select(
        group_col, "lower_fence", "upper_fence", "outliers",
        (F.col("outliers") / F.col("n")).alias("share"), "min_len", "max_len")


def approx_quantiles(df: DataFrame, group_col: str, length_col: str = "length",
                     percentiles=range(1, 100), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from a mergeable sketch (rank error <= n / accuracy)."""
    ps = [p / 100.0 for p in percentiles]
    return df.groupBy(group_col).agg(
        F.percentile_approx(F.col(length_col), ps, accuracy).alias("q")).select(
        group_col, F.posexplode("q").alias("i", "length")).select(
        group_col, (F.col("i") + int(min(percentiles))).cast("int").alias("percentile"),
        F.col("length").cast("bigint"))


def example_per_label(df: DataFrame, key_col: str, label_col: str = "label",
                      text_col: str = "text", chars: int = 300) -> DataFrame:
    """The first ``chars`` code points of the lowest-key row of each label."""
    return df.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(label_col).agg(
        F.min_by(F.struct(F.col(key_col), F.substring(F.col(text_col), 1, chars).alias("excerpt")),
                 F.col(key_col)).alias("r")).select(
        label_col, F.col("r")[key_col].alias(key_col), F.col("r.excerpt").alias("excerpt"))


def split_summary(df: DataFrame, group_col: str = "split", label_col: str = "label") -> DataFrame:
    y = F.col(label_col)
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(y == 1).cast("bigint").alias("positives"),
        F.count_if(y == 0).cast("bigint").alias("negatives"))
