"""Exploration profile of the review corpus, and pre-training rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig, clean_text, word_tokens
from lexiwatch.operators import profile as P
from lexiwatch.operators.sampling import sample_exact as _sample_exact
from lexiwatch.operators.validation import violation_counts
from lexiwatch.session import new_work_dir
from lexiwatch.sources.tables import read_table


def _reviews(spark, data_dir):
    return read_table(spark, data_dir, "reviews")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_profile(_reviews(spark, data_dir).select("review_id", "split", "text", "label"))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_counts(_reviews(spark, data_dir), "split")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_distribution(_reviews(spark, data_dir), "split")


def _lengths(spark, data_dir):
    return P.with_length(_reviews(spark, data_dir).select("review_id", "split", "label", "text"))


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.length_summary(_lengths(spark, data_dir), ["split"])


def length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.length_summary(_lengths(spark, data_dir), ["split", "label"]).drop("std")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.length_histogram(spark, _lengths(spark, data_dir), "split")


def length_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.length_outliers(_lengths(spark, data_dir), "split")


def example_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _reviews(spark, data_dir).where(F.col("split") == "train")
    return P.example_per_label(train, "review_id")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.split_summary(_reviews(spark, data_dir))


def sample_exact(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """The reproducible drift-baseline sample of training reviews."""
    train = _reviews(spark, data_dir).where((F.col("split") == "train") & F.col("text").isNotNull())
    return _sample_exact(train.select("review_id"), "review_id", n, seed)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(_lengths(spark, data_dir), "split")


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cleaned tokens per split (relative sd ``rsd``)."""
    reviews = _reviews(spark, data_dir)
    cleaned = reviews.select("split", clean_text(F.col("text"), CleaningConfig()).alias("t"))
    rows = cleaned.groupBy("split").agg(F.count("t").cast("bigint").alias("exact_rows"))
    tokens = cleaned.select("split", F.explode(word_tokens(F.col("t"))).alias("tok"))
    est = tokens.groupBy("split").agg(F.approx_count_distinct("tok", rsd).cast("bigint").alias("distinct_terms"))
    return rows.join(est, "split", "left").select(
        "split", F.coalesce(F.col("distinct_terms"), F.lit(0)).cast("bigint").alias("distinct_terms"),
        "exact_rows")


def corpus_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations per corpus and split; splits without rows appear with zeros."""
    reviews = _reviews(spark, data_dir)
    r = violation_counts(reviews, ["split"], "text", "label", F.col("label").isin(0, 1)).withColumn(
        "corpus", F.lit("reviews"))
    expected = spark.createDataFrame([("reviews", "train"), ("reviews", "test")], "corpus string, split string")
    r = expected.join(r, ["corpus", "split"], "full")
    spam = read_table(spark, data_dir, "spam_messages").withColumn("split", F.lit("all"))
    s = violation_counts(spam, ["split"], "text", "label",
                         F.col("label").isin("spam", "not_spam", "ham")).withColumn("corpus", F.lit("spam_messages"))
    s = spark.createDataFrame([("spam_messages", "all")], "corpus string, split string").join(
        s, ["corpus", "split"], "left")
    cols = ["rows", "null_text", "blank_text", "null_label", "bad_label"]
    return r.unionByName(s).select("corpus", "split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                        for c in cols])


def corpus_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profile sections written as tables; returns one (section, metric, value) table.

    Each section is computed by its own aggregation and stored under one work
    folder so that notebooks and dashboards can read the parts they need.
    """
    work = new_work_dir(spark, "corpus_profile")
    sections = {
        "columns": column_profile(spark, data_dir),
        "duplicates": duplicate_counts(spark, data_dir),
        "labels": label_distribution(spark, data_dir),
        "lengths": length_summary(spark, data_dir),
        "lengths_by_label": length_by_label(spark, data_dir),
        "histogram": length_histogram(spark, data_dir),
        "outliers": length_outliers(spark, data_dir),
        "examples": example_per_label(spark, data_dir),
        "splits": split_summary(spark, data_dir),
    }
    long_parts = []
    for name, df in sections.items():
        df.write.parquet(f"{work}/{name}")
        part = spark.read.parquet(f"{work}/{name}")
        key_cols = [c for c in part.columns if c in ("split", "label", "column_name", "bin")]
        value_cols = [c for c in part.columns if c not in key_cols]
        key = F.concat_ws("|", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                                 for c in key_cols]) if key_cols else F.lit("")
        long_parts.append(part.select(
            F.lit(name).alias("section"), key.alias("key"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value"))
                                for c in value_cols])).alias("mv")).select("section", "key", "mv.metric", "mv.value"))
    out = long_parts[0]
    for p in long_parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the profile jobs return.

COLUMN_PROFILE_SQL = """
SELECT column_name, data_type, row_count, null_count FROM (
  SELECT 'review_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count,
         count(*) - count(review_id) AS null_count FROM reviews
  UNION ALL SELECT 'split', 'string', count(*), count(*) - count(split) FROM reviews
  UNION ALL SELECT 'text', 'string', count(*), count(*) - count(text) FROM reviews
  UNION ALL SELECT 'label', 'int', count(*), count(*) - count(label) FROM reviews)
"""

DUPLICATE_COUNTS_SQL = """
SELECT split, count(*) AS rows,
       count(*) - count(DISTINCT struct_pack(t := text, l := label)) AS duplicate_rows,
       count(*) - count(DISTINCT struct_pack(t := text)) AS duplicate_texts
FROM reviews GROUP BY split
"""

LABEL_DISTRIBUTION_SQL = """
SELECT split, label, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM reviews GROUP BY split, label
"""

LENGTH_SUMMARY_SQL = """
SELECT split, count(*) AS n, avg(length(text)) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(length(text)) END AS std,
       min(length(text)) AS min, quantile_cont(length(text), 0.25) AS p25,
       quantile_cont(length(text), 0.5) AS p50, quantile_cont(length(text), 0.75) AS p75,
       max(length(text)) AS max
FROM reviews WHERE text IS NOT NULL GROUP BY split
"""

LENGTH_BY_LABEL_SQL = """
SELECT split, label, count(*) AS n, avg(length(text)) AS mean, min(length(text)) AS min,
       quantile_cont(length(text), 0.25) AS p25, quantile_cont(length(text), 0.5) AS p50,
       quantile_cont(length(text), 0.75) AS p75, max(length(text)) AS max
FROM reviews WHERE text IS NOT NULL GROUP BY split, label
"""

LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT split, length(text) AS x FROM reviews WHERE text IS NOT NULL),
b AS (SELECT split, min(x) AS lo, max(x) AS hi FROM l GROUP BY split),
g AS (SELECT split, lo, hi, i AS bin FROM b, range(1, 51) r(i)),
c AS (SELECT l.split,
             CASE WHEN hi = lo THEN 1
                  ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin,
             count(*) AS rows
      FROM l JOIN b USING (split) GROUP BY ALL)
SELECT g.split, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN CAST(lo AS DOUBLE) ELSE lo + (g.bin - 1) * (hi - lo) / 50.0 END AS lower,
       CASE WHEN hi = lo THEN CAST(lo AS DOUBLE) ELSE lo + g.bin * (hi - lo) / 50.0 END AS upper,
       coalesce(c.rows, 0) AS rows
FROM g LEFT JOIN c ON g.split = c.split AND g.bin = c.bin
"""

LENGTH_OUTLIERS_SQL = """
WITH l AS (SELECT split, length(text) AS x FROM reviews WHERE text IS NOT NULL),
f AS (SELECT split, count(*) AS n,
             quantile_cont(x, 0.25) - 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS lower_fence,
             quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) AS upper_fence
      FROM l GROUP BY split)
SELECT split, lower_fence, upper_fence,
       count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) AS outliers,
       count(*) FILTER (WHERE x < lower_fence OR x > upper_fence) / any_value(n) AS share,
       min(x) FILTER (WHERE x < lower_fence OR x > upper_fence) AS min_len,
       max(x) FILTER (WHERE x < lower_fence OR x > upper_fence) AS max_len
FROM l JOIN f USING (split) GROUP BY split, lower_fence, upper_fence
"""

EXAMPLE_PER_LABEL_SQL = """
SELECT label, min(review_id) AS review_id,
       arg_min(substring(text, 1, 300), review_id) AS excerpt
FROM reviews WHERE split = 'train' AND text IS NOT NULL AND label IS NOT NULL GROUP BY label
"""

SPLIT_SUMMARY_SQL = """
SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives
FROM reviews GROUP BY split
"""

SAMPLE_EXACT_SQL = """
SELECT review_id FROM reviews WHERE split = 'train' AND text IS NOT NULL
ORDER BY md5('42:' || CAST(review_id AS VARCHAR)), review_id LIMIT 1000
"""
