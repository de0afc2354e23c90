"""Log analytics jobs over the container log table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.timeparts import utc_day
from lexiwatch.operators import logs as L
from lexiwatch.session import new_work_dir, path_exists, stable_table_dir
from lexiwatch.sources.tables import read_table, table_path

# Evaluation period of the log alert rules (every whole minute, inclusive).
ALERT_PERIOD = ("2026-03-02T00:01:00+00:00", "2026-03-30T00:00:00+00:00")


def _lines(spark, data_dir) -> DataFrame:
    return L.read_container_logs(read_table(spark, data_dir, "container_logs"))


def _events(spark, data_dir) -> DataFrame:
    return L.parse_events(_lines(spark, data_dir))


def read_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable log records; unusable ones are written to a quarantine table with their line_id."""
    raw = read_table(spark, data_dir, "container_logs")
    work = new_work_dir(spark, "container_logs")
    L.quarantined_records(raw).write.parquet(f"{work}/quarantine")
    return L.read_container_logs(raw)


def parse_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select(*L.EVENT_COLUMNS)


INGEST_COLUMNS = ("line_id", "date", "container", "ts", "is_event", "service", "event", "status", "level",
                  "metric", "p_value", "probability")


def ingest_logs(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Parse raw records into ``table``, partitioned by date and container; returns their rows.

    Only the partitions that this input has lines for are written again. Their earlier lines
    stay, and a line that comes again replaces itself: neither reruns nor late lines repeat or
    lose a row. Unusable records go to a quarantine table in the work folder.
    """
    work = new_work_dir(spark, "log_ingest")
    L.quarantined_records(raw).write.parquet(f"{work}/quarantine")
    L.parse_events(L.read_container_logs(raw)).withColumn("date", utc_day(F.col("ts"))).select(
        *INGEST_COLUMNS).write.parquet(f"{work}/lines")
    lines = rows = spark.read.parquet(f"{work}/lines")
    if path_exists(spark, table):
        earlier = spark.read.schema(lines.schema).parquet(table).join(
            lines.select("date", "container").distinct(), ["date", "container"], "left_semi").join(
            lines.select("line_id"), "line_id", "left_anti")
        earlier.select(*INGEST_COLUMNS).write.parquet(f"{work}/earlier")
        rows = lines.unionByName(spark.read.parquet(f"{work}/earlier"))
    # a rebalanced shuffle splits the partitions of busy containers over several tasks
    (rows.hint("rebalance", "date", "container").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "container").parquet(table))
    return lines


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log table into its lasting table of parsed events."""
    return ingest_logs(spark, read_table(spark, data_dir, "container_logs"),
                       stable_table_dir(spark, "log_events", table_path(data_dir, "container_logs")))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why calls fail: logged errors by container, day, message and exception type."""
    return L.error_summary(read_table(spark, data_dir, "container_logs"))


def search_logs(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return L.search_events(_events(spark, data_dir), "monitoring_alert", "sentiment-api", "Low confidence", limit)


def windowed_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.windowed_event_counts(_events(spark, data_dir))


def windowed_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.windowed_event_rates(_events(spark, data_dir))


def windowed_probability_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.windowed_averages(_events(spark, data_dir))


def http_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.http_status_counts(_lines(spark, data_dir))


def updater_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.updater_activity(_lines(spark, data_dir))


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.session_starts(_lines(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_status(L.windowed_event_counts(_events(spark, data_dir)))


def _instant(text: str):
    return F.timestamp_micros(F.lit(int(dt.datetime.fromisoformat(text).timestamp() * 1_000_000)))


def alert_rule_states(spark: SparkSession, data_dir: str, period=ALERT_PERIOD) -> DataFrame:
    matches = L.rule_matches(_events(spark, data_dir))
    return L.alert_rule_states(matches, L.rules_table(spark), _instant(period[0]), _instant(period[1]))


def alert_rule_history(spark: SparkSession, data_dir: str, period=ALERT_PERIOD) -> DataFrame:
    """When each log alert rule was firing, normal or without data."""
    matches = L.rule_matches(_events(spark, data_dir))
    return L.alert_rule_history(matches, L.rules_table(spark), _instant(period[0]), _instant(period[1]))
