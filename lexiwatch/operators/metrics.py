"""Classification metrics from (label, prediction) columns, computed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp for class 1."""
    y, p = F.col(label_col), F.col(pred_col)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 of class 1; 0 on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    return (counts
            .withColumn("accuracy", _ratio(tp + tn, total))
            .withColumn("precision", _ratio(tp, tp + fp))
            .withColumn("recall", _ratio(tp, tp + fn))
            .withColumn("f1", _ratio(2 * tp, 2 * tp + fp + fn)))


def binary_metrics(df: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    return with_binary_metrics(confusion_counts(df, label_col, pred_col))


def confusion_matrix(spark: SparkSession, df: DataFrame, label_col: str = "label",
                     pred_col: str = "prediction", domain=(0, 1)) -> DataFrame:
    """Counts for every (actual, predicted) pair of the domain, zero cells included."""
    cells = spark.createDataFrame([(a, p) for a in domain for p in domain],
                                  "actual int, predicted int")
    counts = df.groupBy(F.col(label_col).cast("int").alias("actual"),
                        F.col(pred_col).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    return cells.join(F.broadcast(counts), on=["actual", "predicted"], how="left").select(
        "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def classification_report(counts: DataFrame, names=("negative", "positive")) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def cls(name, t, f_pos, f_neg, support):
        prec, rec = _ratio(t, t + f_pos), _ratio(t, t + f_neg)
        f1 = _ratio(2 * t, 2 * t + f_pos + f_neg)
        return F.struct(F.lit(name).alias("class"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    neg = cls(names[0], tn, fn, fp, tn + fp)
    pos = cls(names[1], tp, fp, fn, tp + fn)
    rows = counts.select(neg.alias("n"), pos.alias("p"), total.alias("total"),
                         _ratio(tp + tn, total).alias("acc"))
    n, p = F.col("n"), F.col("p")
    tot = F.col("total").cast("double")

    def avg(field, weighted):
        if weighted:
            return F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
                (n[field] * n["support"] + p[field] * p["support"]) / tot)
        return (n[field] + p[field]) / F.lit(2.0)

    acc = F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                   F.lit(None).cast("double").alias("recall"), F.col("acc").alias("f1"),
                   F.col("total").cast("bigint").alias("support"))
    macro = F.struct(F.lit("macro avg").alias("class"), avg("precision", False).alias("precision"),
                     avg("recall", False).alias("recall"), avg("f1", False).alias("f1"),
                     F.col("total").cast("bigint").alias("support"))
    weighted = F.struct(F.lit("weighted avg").alias("class"), avg("precision", True).alias("precision"),
                        avg("recall", True).alias("recall"), avg("f1", True).alias("f1"),
                        F.col("total").cast("bigint").alias("support"))
    return rows.select(F.explode(F.array(n, p, acc, macro, weighted)).alias("r")).select("r.*")
