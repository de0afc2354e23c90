"""Scoring traffic and prediction-stream jobs: request validation, batch scoring,
labels and confidence, count-window monitoring and alerts, event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.timeparts import utc_day, utc_hour_start
from lexiwatch.operators import monitor as M
from lexiwatch.operators import requests as R
from lexiwatch.operators.drift import category_drift, ks_two_sample
from lexiwatch.plans.sentiment import trained_sentiment
from lexiwatch.session import new_work_dir
from lexiwatch.sources.tables import read_table

SENTIMENT_PREFIX = "sentiment-api"
SPAM_PREFIX = "spam-api"


def _requests(spark, data_dir):
    return read_table(spark, data_dir, "requests")


def _predictions(spark, data_dir):
    return read_table(spark, data_dir, "predictions")


# ---------------------------------------------------------------- requests


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with their text and rejected ones with a reason; rejects also written apart."""
    parsed = R.parse_requests(_requests(spark, data_dir))
    work = new_work_dir(spark, "parse_requests")
    parsed.write.parquet(f"{work}/parsed")
    out = spark.read.parquet(f"{work}/parsed")
    out.where(~F.col("valid")).write.parquet(f"{work}/rejected")
    return out


def rejection_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = R.parse_requests(_requests(spark, data_dir), keep=("received_at",))
    return parsed.where(~F.col("valid")).groupBy(
        "service", "reason", utc_hour_start(F.col("received_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rejected"))


def normalize_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.normalize_replies(_requests(spark, data_dir))


def valid_sentiment_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    reqs = requests.where(F.col("service").startswith(SENTIMENT_PREFIX))
    return R.parse_requests(reqs, keep=keep).where("valid")


def score_requests(job, valid: DataFrame, threshold: float = 0.5) -> DataFrame:
    """probability, serving label (p >= threshold) and sentiment for valid requests."""
    scores = job.score_texts(valid.select("request_id", "text"), "request_id", "text")
    label = (F.col("probability") >= F.lit(threshold)).cast("int")
    return valid.select("request_id", "service").join(scores, "request_id").select(
        "request_id", "service", "probability", label.alias("label"),
        F.when(label == 1, "positive").otherwise("negative").alias("sentiment"))


def sentiment_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request of the sentiment services with the trained review model."""
    job = trained_sentiment(spark, data_dir)
    return score_requests(job, valid_sentiment_requests(_requests(spark, data_dir)))


def replay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, how often the newly trained model would answer logged requests otherwise than was served."""
    served = R.normalize_replies(_requests(spark, data_dir).where(F.col("service").startswith(SENTIMENT_PREFIX))) \
        .where(F.col("probability").isNotNull()).select("request_id", F.col("probability").alias("served"))
    p, was = F.col("probability"), F.col("served")
    return sentiment_batch_scoring(spark, data_dir).join(served, "request_id").groupBy("service").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if((p >= 0.5) == (was >= 0.5)).alias("agreed"),
        F.count_if((p >= 0.5) & (was < 0.5)).alias("to_positive"),
        F.count_if((p < 0.5) & (was >= 0.5)).alias("to_negative"),
        F.avg(F.abs(p - was)).alias("mean_abs_change"))


# Start of the second half of the period (the current side of tabular drift).
PERIOD_MIDPOINT = "2026-03-16T00:00:00Z"


def tabular_drift(spark: SparkSession, data_dir: str, split_at: str = PERIOD_MIDPOINT,
                  p_threshold: float = 0.05) -> DataFrame:
    """KS per service and numeric request column, second half against first half."""
    reqs = R.distinct_requests(_requests(spark, data_dir))
    cut = F.to_timestamp(F.lit(split_at))
    side = F.when(F.col("received_at") < cut, "ref").otherwise("cur")
    values = reqs.select("service", side.alias("side"), F.col("latency_ms"),
                         F.length("body").cast("double").alias("body_length"))
    long = values.select("service", "side", F.explode(F.array(
        F.struct(F.lit("latency_ms").alias("feature"), F.col("latency_ms").alias("value")),
        F.struct(F.lit("body_length").alias("feature"), F.col("body_length").alias("value")))).alias("f")).select(
        "service", "side", "f.feature", "f.value").where(F.col("value").isNotNull())
    res = ks_two_sample(long, ["service", "feature"])
    n_features = 2
    return res.select("service", "feature", "statistic", "p_value",
                      (F.col("p_value") < F.lit(p_threshold / n_features)).alias("drift"))


def request_mix_drift(spark: SparkSession, data_dir: str, split_at: str = PERIOD_MIDPOINT,
                      p_threshold: float = 0.05) -> DataFrame:
    """Per service: did the mix of status codes, outcomes and answered labels change in the second half?"""
    requests = _requests(spark, data_dir)
    side = F.when(F.col("received_at") < F.to_timestamp(F.lit(split_at)), "ref").otherwise("cur").alias("side")
    calls = R.parse_requests(requests, keep=("received_at", "http_status")).select("service", side, F.inline(F.array(
        F.struct(F.lit("http_status").alias("feature"), F.col("http_status").cast("string").alias("value")),
        F.struct(F.lit("outcome").alias("feature"), F.coalesce("reason", F.lit("valid")).alias("value")))))
    labels = R.normalize_replies(requests, keep=("received_at",)).select(
        "service", side, F.lit("label").alias("feature"), F.col("label").alias("value"))
    tests = category_drift(calls.unionByName(labels), ["service", "feature"])
    return tests.select("service", "feature", "statistic", "dof", "p_value", (F.col("p_value") < p_threshold / 3).alias("drift"),
                        "grown", "share_before", "share_after")


def daily_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and UTC day: traffic, rejections, server errors, prediction volume and shares."""
    parsed = R.parse_requests(_requests(spark, data_dir), keep=("received_at", "http_status"))
    req = parsed.groupBy("service", utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count_if(~F.col("valid")).cast("bigint").alias("rejected"),
        F.count_if(F.col("http_status") >= 500).cast("bigint").alias("server_errors"))
    # unscored predictions count for nothing, but their service and day still get a row
    p = F.nanvl("probability", F.lit(None).cast("double"))
    pred = _predictions(spark, data_dir).groupBy("service", utc_day(F.col("ts")).alias("day")).agg(
        F.count(p).cast("bigint").alias("predictions"),
        F.avg((p >= 0.5).cast("double")).alias("positive_share"),
        F.avg((M.confidence(p) < F.lit(M.LOW_CONFIDENCE)).cast("double")).alias("low_confidence_share"))
    out = req.join(pred, ["service", "day"], "full")
    return out.select("service", "day",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("requests", "rejected", "server_errors", "predictions")],
                      "positive_share", "low_confidence_share")


# ---------------------------------------------------------------- predictions


def decide_label(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _predictions(spark, data_dir)
    p = F.col("probability")
    label = M.decide_label(p, inclusive=True)
    return preds.select("seq", "service", label.alias("label"),
                        M.decide_label(p, inclusive=False).alias("label_strict"),
                        M.class_name(F.col("service"), label).alias("class_name"))


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    p = F.col("probability")
    return _predictions(spark, data_dir).select("seq", M.confidence(p).alias("confidence"),
                                                M.low_confidence(p).alias("low_confidence"))


def last_n_window(spark: SparkSession, data_dir: str, n: int = M.WINDOW_SIZE) -> DataFrame:
    s = M.scored(_predictions(spark, data_dir))
    return M.last_n(s, n=n).select("seq", "service", F.col("position").cast("int"))


def stats_events(stats: DataFrame) -> DataFrame:
    """prediction_stats monitoring events (one JSON line per service)."""
    payload = F.struct(F.col("service"), F.lit("prediction_stats").alias("event"), F.lit(1).alias("version"),
                       *[F.col(c) for c in stats.columns if c != "service"])
    return stats.select("service", F.to_json(payload).alias("line"))


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = M.prediction_stats(_predictions(spark, data_dir))
    work = new_work_dir(spark, "prediction_stats")
    stats.write.parquet(f"{work}/stats")
    out = spark.read.parquet(f"{work}/stats")
    stats_events(out).select("line").write.text(f"{work}/events")
    return out


def rolling_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rolling_stats(_predictions(spark, data_dir))


def low_confidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.low_confidence_alerts(_predictions(spark, data_dir))


def ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ratio_alerts(M.prediction_stats(_predictions(spark, data_dir)))


def recent_alerts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    return M.recent_alerts(M.low_confidence_alerts(_predictions(spark, data_dir)), limit)


def prediction_events(scored: DataFrame) -> DataFrame:
    """``(seq, service, ts, line)``: a 'prediction' monitoring event per scored prediction.

    Members in order: service, event, version, probability, label and then
    sentiment (sentiment services) or prediction (spam services).
    """
    p = F.col("probability")
    label = (p >= F.lit(0.5)).cast("int")
    base = [F.col("service"), F.lit("prediction").alias("event"), F.lit(1).alias("version"),
            p.alias("probability"), label.alias("label")]
    svc = F.col("service")
    line = (F.when(svc.startswith(SENTIMENT_PREFIX), F.to_json(F.struct(
        *base, F.when(label == 1, "positive").otherwise("negative").alias("sentiment"))))
        .when(svc.startswith(SPAM_PREFIX), F.to_json(F.struct(
            *base, F.when(label == 1, "spam").otherwise("not_spam").alias("prediction"))))
        .otherwise(F.to_json(F.struct(*base))))
    return scored.select("seq", "service", "ts", line.alias("line"))


def monitoring_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render scored predictions as JSON event lines and append them to a dated event folder."""
    events = prediction_events(M.scored(_predictions(spark, data_dir)))
    work = new_work_dir(spark, "event_export")
    events.select("line", utc_day(F.col("ts")).alias("date")).write.mode("append") \
        .partitionBy("date").text(f"{work}/events")
    return events.select("seq", "line")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the prediction jobs return.

_SCORED = "(SELECT * FROM predictions WHERE probability IS NOT NULL AND NOT isnan(probability))"

DECIDE_LABEL_SQL = """
SELECT seq, service,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
            WHEN probability >= 0.5::DOUBLE THEN 1 ELSE 0 END AS label,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
            WHEN probability > 0.5::DOUBLE THEN 1 ELSE 0 END AS label_strict,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
            WHEN service LIKE 'sentiment-api%' THEN CASE WHEN probability >= 0.5::DOUBLE THEN 'positive' ELSE 'negative' END
            WHEN service LIKE 'spam-api%' THEN CASE WHEN probability >= 0.5::DOUBLE THEN 'spam' ELSE 'not_spam' END
       END AS class_name
FROM predictions
"""

PREDICTION_CONFIDENCE_SQL = """
SELECT seq,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE abs(probability - 0.5::DOUBLE) * 2 END AS confidence,
       CASE WHEN probability IS NULL OR isnan(probability) THEN NULL ELSE abs(probability - 0.5::DOUBLE) * 2 < 0.6::DOUBLE END
         AS low_confidence
FROM predictions
"""

LAST_N_WINDOW_SQL = f"""
SELECT seq, service, CAST(position AS INTEGER) AS position FROM (
  SELECT seq, service, row_number() OVER (PARTITION BY service ORDER BY seq DESC) AS position FROM {_SCORED})
WHERE position <= 1000
"""

PREDICTION_STATS_SQL = f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY seq DESC) AS pos
                          FROM {_SCORED}) WHERE pos <= 1000),
l AS (SELECT service, count(*) AS lifetime_count FROM {_SCORED} GROUP BY service)
SELECT service, count(*) AS total_predictions,
       count(*) FILTER (WHERE probability >= 0.5::DOUBLE) AS positive_predictions,
       count(*) FILTER (WHERE probability < 0.5::DOUBLE) AS negative_predictions,
       count(*) FILTER (WHERE probability >= 0.5::DOUBLE) / count(*) AS positive_ratio,
       avg(abs(probability - 0.5::DOUBLE) * 2) AS avg_confidence,
       stddev_pop(abs(probability - 0.5::DOUBLE) * 2) AS confidence_std,
       count(*) FILTER (WHERE abs(probability - 0.5::DOUBLE) * 2 < 0.6::DOUBLE) AS low_confidence_count,
       any_value(lifetime_count) AS lifetime_count
FROM w JOIN l USING (service) GROUP BY service
"""

ROLLING_PREDICTION_STATS_SQL = f"""
SELECT seq, service,
       CAST(count(*) OVER w AS INTEGER) AS window_rows,
       sum(CASE WHEN probability >= 0.5::DOUBLE THEN 1 ELSE 0 END) OVER w / count(*) OVER w AS positive_ratio,
       avg(abs(probability - 0.5::DOUBLE) * 2) OVER w AS avg_confidence
FROM {_SCORED}
WINDOW w AS (PARTITION BY service ORDER BY seq ROWS BETWEEN 999 PRECEDING AND CURRENT ROW)
"""

LOW_CONFIDENCE_ALERTS_SQL = f"""
SELECT service, seq, ordinal, 'info' AS level, 'confidence' AS metric,
       abs(probability - 0.5::DOUBLE) * 2 AS value, 0.6::DOUBLE AS threshold,
       'Low confidence prediction detected' AS message
FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY seq) AS ordinal FROM {_SCORED})
WHERE ordinal % 100 = 0 AND abs(probability - 0.5::DOUBLE) * 2 < 0.6::DOUBLE
"""

RATIO_ALERTS_SQL = f"""
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY seq DESC) AS pos
                          FROM {_SCORED}) WHERE pos <= 1000),
s AS (SELECT service, count(*) AS n, count(*) FILTER (WHERE probability >= 0.5::DOUBLE) / count(*) AS r
      FROM w GROUP BY service)
SELECT service, CASE WHEN abs(r - 0.5::DOUBLE) >= 0.2::DOUBLE THEN 'critical' ELSE 'warning' END AS level,
       'positive_ratio' AS metric, r AS value, 0.5::DOUBLE AS threshold
FROM s WHERE n >= 50 AND abs(r - 0.5::DOUBLE) >= 0.2::DOUBLE OR (n >= 50 AND abs(r - 0.5::DOUBLE) >= 0.3::DOUBLE)
"""

RECENT_ALERTS_SQL = f"""
WITH a AS (SELECT service, seq, abs(probability - 0.5::DOUBLE) * 2 AS value
           FROM (SELECT *, row_number() OVER (PARTITION BY service ORDER BY seq) AS ordinal FROM {_SCORED})
           WHERE ordinal % 100 = 0 AND abs(probability - 0.5::DOUBLE) * 2 < 0.6::DOUBLE),
k AS (SELECT *, row_number() OVER (PARTITION BY service ORDER BY seq DESC) AS newest FROM a)
SELECT service, seq, CAST(row_number() OVER (PARTITION BY service ORDER BY seq) AS INTEGER) AS position, value
FROM k WHERE newest <= 50
"""
