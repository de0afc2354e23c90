"""Prediction monitoring over count windows, per service.

The monitor's window is a service's newest N scored predictions. Top-N per
key is planned as a window-group limit: every partition keeps at most N rows
per key before the shuffle, so a dominant service ships N rows per partition
rather than all of its rows. Ordinals and rolling windows use the bucketed
running totals, never one task per service.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiwatch.operators.ranking import default_bucket_count, range_bucket, running_totals

# Confidence below this is "low" (a double, as in the serving code).
LOW_CONFIDENCE = 0.6
POSITIVE_THRESHOLD = 0.5
WINDOW_SIZE = 1000


def is_scored(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p)


def scored(predictions: DataFrame, prob_col: str = "probability") -> DataFrame:
    """Predictions with a usable (non-null, non-NaN) probability."""
    return predictions.where(is_scored(F.col(prob_col)))


def confidence(p: Column) -> Column:
    """abs(p - 0.5) * 2 in double arithmetic; null for null or NaN."""
    return F.when(is_scored(p), F.abs(p - F.lit(0.5)) * F.lit(2.0))


def low_confidence(p: Column, threshold: float = LOW_CONFIDENCE) -> Column:
    return F.when(is_scored(p), confidence(p) < F.lit(float(threshold)))


def decide_label(p: Column, threshold: float = POSITIVE_THRESHOLD, inclusive: bool = True) -> Column:
    """1 when p >= threshold (serving) or p > threshold (evaluation); null for null/NaN."""
    hit = p >= F.lit(float(threshold)) if inclusive else p > F.lit(float(threshold))
    return F.when(is_scored(p), hit.cast("int"))


def class_name(service: Column, label: Column) -> Column:
    """positive/negative for sentiment services, spam/not_spam for spam services."""
    return (F.when(service.startswith("sentiment-api"),
                   F.when(label == 1, "positive").when(label == 0, "negative"))
            .when(service.startswith("spam-api"),
                  F.when(label == 1, "spam").when(label == 0, "not_spam")))


def last_n(df: DataFrame, part: str = "service", order: str = "seq", n: int = WINDOW_SIZE,
           position: str = "position") -> DataFrame:
    """Each key's newest ``n`` rows by ``order``; ``position`` 1 is the newest."""
    w = Window.partitionBy(part).orderBy(F.desc(order))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def window_stats(window_rows: DataFrame, lifetime: DataFrame, part: str = "service",
                 prob_col: str = "probability") -> DataFrame:
    """Counts, positive ratio, confidence mean / population std and low count per key."""
    p = F.col(prob_col)
    pos = p >= F.lit(POSITIVE_THRESHOLD)
    conf = confidence(p)
    stats = window_rows.groupBy(part).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_predictions"),
        F.count_if(pos).cast("bigint").alias("positive_predictions"),
        F.count_if(~pos).cast("bigint").alias("negative_predictions"),
        F.avg(conf).alias("avg_confidence"),
        F.stddev_pop(conf).alias("confidence_std"),
        F.count_if(conf < F.lit(LOW_CONFIDENCE)).cast("bigint").alias("low_confidence_count"))
    return stats.join(lifetime, part, "left").select(
        part, "total_predictions", "positive_predictions", "negative_predictions",
        (F.col("positive_predictions") / F.col("total_predictions")).alias("positive_ratio"),
        "avg_confidence", "confidence_std", "low_confidence_count",
        F.coalesce(F.col("lifetime_count"), F.lit(0)).cast("bigint").alias("lifetime_count"))


def prediction_stats(predictions: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    s = scored(predictions)
    lifetime = s.groupBy("service").agg(F.count(F.lit(1)).alias("lifetime_count"))
    return window_stats(last_n(s, n=n), lifetime)


def with_ordinals(scored_df: DataFrame, sums: dict[str, Column] | None = None,
                  n_buckets: int | None = None) -> DataFrame:
    """Exact per-service ordinal by seq ascending, plus running sums, without a hot task."""
    spark = scored_df.sparkSession
    bucket = range_bucket(scored_df, "seq", n_buckets or default_bucket_count(spark))
    return running_totals(scored_df, part=["service"], order=[F.col("seq")], bucket=bucket,
                          sums=sums, ordinal="ordinal")


def rolling_stats(predictions: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """Window stats as of every scored prediction over the service's last ``n`` rows.

    Running totals P(o) give window sums as P(o) - P(o - n); the lagged totals
    are fetched with an equi-join on (service, ordinal), which shuffles evenly.
    """
    s = scored(predictions).select("seq", "service", "probability")
    p = F.col("probability")
    run = with_ordinals(s, sums={
        "cum_pos": (p >= F.lit(POSITIVE_THRESHOLD)).cast("bigint"),
        "cum_conf": confidence(p).cast("decimal(38,18)")}).cache()
    lagged = run.select("service", (F.col("ordinal") + n).alias("ordinal"),
                        F.col("cum_pos").alias("lag_pos"), F.col("cum_conf").alias("lag_conf"))
    joined = run.join(lagged, ["service", "ordinal"], "left")
    rows = F.least(F.col("ordinal"), F.lit(n)).cast("int")
    pos = F.col("cum_pos") - F.coalesce(F.col("lag_pos"), F.lit(0))
    conf = F.col("cum_conf") - F.coalesce(F.col("lag_conf"), F.lit(0))
    return joined.select("seq", "service", rows.alias("window_rows"),
                         (pos / rows).cast("double").alias("positive_ratio"),
                         (conf / rows).cast("double").alias("avg_confidence"))


def low_confidence_alerts(predictions: DataFrame, every: int = 100,
                          threshold: float = LOW_CONFIDENCE) -> DataFrame:
    """Info alert for a low-confidence row whose service ordinal is a multiple of ``every``."""
    s = scored(predictions).select("seq", "service", "probability")
    ranked = with_ordinals(s)
    conf = confidence(F.col("probability"))
    return ranked.where((F.col("ordinal") % every == 0) & (conf < F.lit(float(threshold)))).select(
        "service", "seq", F.col("ordinal").cast("bigint"), F.lit("info").alias("level"),
        F.lit("confidence").alias("metric"), conf.alias("value"),
        F.lit(float(threshold)).alias("threshold"),
        F.lit("Low confidence prediction detected").alias("message"))


def ratio_alerts(stats: DataFrame, reference_share: float = 0.5, critical: float = 0.2,
                 warning: float = 0.3, min_rows: int = 50) -> DataFrame:
    """Alert when the window's positive share departs from the reference share."""
    d = F.abs(F.col("positive_ratio") - F.lit(float(reference_share)))
    level = F.when(d >= F.lit(float(critical)), "critical").when(d >= F.lit(float(warning)), "warning")
    return stats.where(F.col("total_predictions") >= min_rows).select(
        "service", level.alias("level"), F.lit("positive_ratio").alias("metric"),
        F.col("positive_ratio").alias("value"),
        F.lit(float(reference_share)).alias("threshold")).where(F.col("level").isNotNull())


def recent_alerts(alerts: DataFrame, limit: int = 50) -> DataFrame:
    """Each service's newest ``limit`` alerts, numbered oldest first; limit 0 keeps none."""
    if limit <= 0:
        return alerts.select("service", "seq", F.lit(1).alias("position"), "value").limit(0)
    newest = last_n(alerts, n=limit, position="__newest")
    cnt = F.count(F.lit(1)).over(Window.partitionBy("service"))
    return newest.select("service", "seq", (cnt - F.col("__newest") + 1).cast("int").alias("position"),
                         "value")
