"""What operators' commands found on running prediction monitors.

A monitor obeys three commands: ``reset`` starts its predictions and alerts from zero, ``rebuild``
does so too and takes a new reference, and ``clear_alerts`` drops the alerts alone. So the first two end a
period, in which predictions are counted and numbered; every command ends a stretch of alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiwatch.operators import monitor as M
from lexiwatch.operators.ranking import default_bucket_count, range_bucket, running_totals

CLEAR_ALERTS, REBUILD = "clear_alerts", "rebuild"


def command_log(commands: DataFrame, scored: DataFrame, every: int = 100) -> DataFrame:
    """``(service, command_time, command, predictions, alerts)`` for every command.

    ``commands`` has ``service``, ``ts`` and ``command``, one row for each service and time; ``scored`` holds
    predictions with a score. ``predictions`` counts those of the period up to the command, ``alerts`` the
    alerts since the command before. A prediction made at the time of a command comes before it.

    Periods and stretches are numbered by running sums over time ranges, and predictions by ranges of
    ``seq``, so that a service with most of the predictions is spread over many tasks.
    """
    is_command = F.col("command").isNotNull()
    ends = (is_command & (F.col("command") != CLEAR_ALERTS)).cast("int")
    events = scored.select("service", "ts", "seq", M.confidence(F.col("probability")).alias("confidence")).unionByName(
        commands.select("service", "ts", "command"), allowMissingColumns=True).withColumn("at", F.unix_micros("ts"))
    buckets = default_bucket_count(scored.sparkSession)
    placed = running_totals(
        events.withColumn("seq_range", range_bucket(events, "seq", buckets)), part=["service"], order=[F.col("at"), is_command],
        bucket=range_bucket(events, "at", buckets), sums={"stretch": is_command.cast("int"), "period": ends}, ordinal="event")

    numbered = running_totals(placed.where(~is_command).select("service", "period", "stretch", "seq", "seq_range", "confidence"),
                              part=["service", "period"], order=[F.col("seq")], bucket=F.col("seq_range"))
    alert = (F.col("ordinal") % every == 0) & (F.col("confidence") < M.LOW_CONFIDENCE)
    found = numbered.groupBy("service", "period", "stretch").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(alert).alias("alerts"))

    # a command's own sums already count itself
    closed = placed.where(is_command).select("service", F.col("ts").alias("command_time"), "command",
                                             (F.col("period") - ends).alias("period"), (F.col("stretch") - 1).alias("stretch"))
    so_far = Window.partitionBy("service", "period").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    return closed.join(found, ["service", "period", "stretch"], "left").fillna(0, ["rows", "alerts"]).select(
        "service", "command_time", "command", F.sum("rows").over(so_far).alias("predictions"), "alerts")


def with_reference(log: DataFrame, references: DataFrame) -> DataFrame:
    """Add what the latest rebuild up to each command took as reference; null before the first.

    ``references`` has ``service``, ``command_time`` and the columns to add, for every rebuild.
    """
    added = [c for c in references.columns if c not in ("service", "command_time")]
    until = Window.partitionBy("service").orderBy("command_time").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("command") == REBUILD, F.struct(*added)), ignorenulls=True).over(until)
    return log.join(references, ["service", "command_time"], "left").withColumn("latest", latest).select(
        *log.columns, *[F.col("latest")[c].alias(c) for c in added])
