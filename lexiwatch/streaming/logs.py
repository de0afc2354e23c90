"""Continuous log metrics and alert rules over the container log stream.

Each stream keeps one grouped count per (key, window end) in state, with a
watermark on the window end. The delay is the allowed lateness (3 hours) plus
the longest window, so any line at most 3 hours behind the newest earlier
line still lands in a window that is open. Update mode emits changed counts
each micro-batch; the sink keeps them as an update log and the final tables
hold the newest count per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.operators import logs as L
from lexiwatch.plans.logs import ALERT_PERIOD, _instant
from lexiwatch.session import new_work_dir
from lexiwatch.streaming.common import batch_writer, latest_per_key, read_batches, run_until_caught_up, table_stream

LATENESS_HOURS = 3


def metric_rows(events: DataFrame) -> DataFrame:
    """``(metric, service, window_end)`` per counted line, as in the batch counts."""
    ev, line = F.col("event"), F.col("line")
    drift = events.where((ev == "drift_report") & (F.col("status") == "drift_detected")).select(
        F.lit("drift_detected").alias("metric"), "service", L.window_end(F.col("ts"), 5 * L.MINUTE).alias("window_end"))
    preds = events.where(L.prediction_lines(events)).select(
        F.lit("predictions").alias("metric"), L.container_service(F.col("container")).alias("service"),
        L.window_end(F.col("ts"), L.HOUR).alias("window_end"))
    low = events.where((ev == "monitoring_alert") & line.contains("Low confidence")).select(
        F.lit("low_confidence_alerts").alias("metric"), "service", L.window_end(F.col("ts"), L.HOUR).alias("window_end"))
    return drift.unionByName(preds).unionByName(low)


def _updates(df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    return {"updates": df.withColumn("batch_id", F.lit(batch_id))}


def start_counts(rows: DataFrame, keys: list[str], longest_window_s: int, out_dir: str, checkpoint: str,
                 value: str) -> None:
    delay = f"{LATENESS_HOURS * 3600 + longest_window_s} seconds"
    counts = rows.withWatermark("window_end", delay).groupBy(*keys, "window_end").agg(
        F.count(F.lit(1)).cast("bigint").alias(value))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir, _updates)),
                        checkpoint)


def stream_events(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None,
                  source: str | None) -> DataFrame:
    raw = table_stream(spark, data_dir, "container_logs", max_files_per_trigger, path=source)
    return L.parse_events(L.read_container_logs(raw))


def stream_log_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                       source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Windowed log counts; a call with the ``work_dir`` of an earlier one resumes there."""
    work = work_dir or new_work_dir(spark, "stream_log_metrics")
    start_counts(metric_rows(stream_events(spark, data_dir, max_files_per_trigger, source)),
                 ["metric", "service"], L.HOUR, f"{work}/out", f"{work}/checkpoint", "events")
    final = latest_per_key(read_batches(spark, f"{work}/out", "updates"),
                           ["metric", "service", "window_end"]).select("metric", "service", "window_end", "events")
    metrics = f"{new_work_dir(spark, 'log_metrics')}/metrics"
    final.write.parquet(metrics)
    return spark.read.parquet(metrics)


def rule_transitions(states: DataFrame) -> DataFrame:
    """'firing' at the first minute a rule fires and 'resolved' at the first minute it stops."""
    from pyspark.sql import Window
    w = Window.partitionBy("rule").orderBy("eval_time")
    minute = 60_000_000
    t = F.unix_micros("eval_time")
    marked = states.select("rule", "eval_time", t.alias("__t"), F.lag(t).over(w).alias("__p"),
                           F.lead(t).over(w).alias("__n"))
    cur = F.col("__t")
    firing = marked.where(F.col("__p").isNull() | (cur - F.col("__p") != minute)).select(
        "rule", "eval_time", F.lit("firing").alias("state"))
    resolved = marked.where(F.col("__n").isNull() | (F.col("__n") - cur != minute)).select(
        "rule", F.timestamp_micros(cur + minute).alias("eval_time"), F.lit("resolved").alias("state"))
    return firing.unionByName(resolved)


def stream_alert_rules(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                       source: str | None = None, period=ALERT_PERIOD, work_dir: str | None = None) -> DataFrame:
    """Per-minute rule counts kept as streaming state; firings evaluated from the settled counts.

    A call with the ``work_dir`` of an earlier one resumes where that stopped.
    """
    work = work_dir or new_work_dir(spark, "stream_alert_rules")
    matches = L.rule_matches(stream_events(spark, data_dir, max_files_per_trigger, source)).select(
        "rule", L.window_end(F.col("ts"), L.MINUTE).alias("window_end"))
    start_counts(matches, ["rule"], L.MINUTE, f"{work}/out", f"{work}/checkpoint", "n")
    per_minute = latest_per_key(read_batches(spark, f"{work}/out", "updates"), ["rule", "window_end"])
    rules = L.rules_table(spark)
    spread = per_minute.join(F.broadcast(rules), "rule").select(
        "rule", "threshold", "n", F.explode(F.sequence(F.lit(0), F.col("range_minutes") - 1)).alias("k"),
        "window_end").select(
        "rule", "threshold", "n",
        F.timestamp_micros(F.unix_micros("window_end") + F.col("k") * F.lit(60_000_000)).alias("eval_time"))
    start, end = _instant(period[0]), _instant(period[1])
    states = spread.where((F.col("eval_time") >= start) & (F.col("eval_time") <= end)).groupBy(
        "rule", "threshold", "eval_time").agg(F.sum("n").cast("bigint").alias("value")).where(
        F.col("value") > F.col("threshold")).select("rule", "eval_time", "value")
    settled = new_work_dir(spark, "alert_rules")
    states.write.parquet(f"{settled}/states")
    states = spark.read.parquet(f"{settled}/states")
    rule_transitions(states).write.parquet(f"{settled}/transitions")
    return states
