"""Streaming prediction monitor: exact windows, counters and alerts, in whatever order rows arrive.

An alert depends on how many predictions of its service come before it, so that one late row
renumbers all later ones. The monitor therefore keeps an index by order statistics. The state
store holds the scores of each service in ranges of ``seq``, and a micro-batch touches only the
ranges that it has rows for. Each of these hands out its number of rows, its newest scores, and
its low-confidence rows with their place in the range. A running sum of the row numbers turns places
into ordinals; alerts of later ranges are numbered anew without their predictions.

State grows with the predictions, some 16 bytes each, but no group is larger than a range. For
long histories use the RocksDB state store, which keeps state on disk.

A monitoring reset, also a late one, removes the predictions up to its time: see
``stream_monitor_reset``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lexiwatch.operators import monitor as M
from lexiwatch.operators.logs import read_container_logs
from lexiwatch.plans.serving import stats_events
from lexiwatch.session import list_dirs, new_work_dir, path_exists
from lexiwatch.sources.tables import table_path
from lexiwatch.streaming.common import batch_writer, latest_per_key, read_batches, run_until_caught_up, table_stream

#: Predictions in one range of the index, on average, and its least width in sequence numbers.
RANGE_WIDTH = 8192
INDEX_SCHEMA = ("service string, part bigint, rows bigint, recent_seq array<bigint>, recent_probability array<double>, "
                "low_seq array<bigint>, low_place array<bigint>, low_value array<double>")
STATE_SCHEMA = "seqs array<bigint>, probabilities array<double>"


def range_index(window: int = M.WINDOW_SIZE, low: float = M.LOW_CONFIDENCE):
    """State function that adds a micro-batch's rows to one range and returns its index entry."""
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seqs, scores = (list(part) for part in state.get) if state.exists else ([], [])
        for frame in frames:
            seqs += frame["seq"].tolist()
            scores += frame["probability"].tolist()
        order = np.argsort(seqs, kind="stable")
        seqs, scores = np.array(seqs, np.int64)[order], np.array(scores)[order]
        state.update((seqs.tolist(), scores.tolist()))
        confidence = np.abs(scores - 0.5) * 2.0
        unsure = np.flatnonzero(confidence < low)
        yield pd.DataFrame({
            "service": key[0], "part": key[1], "rows": len(seqs), "recent_seq": [seqs[-window:]],
            "recent_probability": [scores[-window:]], "low_seq": [seqs[unsure]], "low_place": [unsure + 1],
            "low_value": [confidence[unsure]]})

    return update


def window_statistics(index: DataFrame, window: int = M.WINDOW_SIZE) -> DataFrame:
    """Statistics of each service's newest predictions, from its newest ranges."""
    newer = Window.partitionBy("service").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    recent = (index.withColumn("newer", F.coalesce(F.sum("rows").over(newer), F.lit(0))).where(F.col("newer") < window)
              .select("service", F.explode(F.arrays_zip("recent_seq", "recent_probability")).alias("r"))
              .select("service", F.col("r.recent_seq").alias("seq"), F.col("r.recent_probability").alias("probability")))
    return M.window_stats(M.last_n(recent, n=window), index.groupBy("service").agg(F.sum("rows").alias("lifetime_count")))


def numbered_alerts(index: DataFrame, every: int = 100) -> DataFrame:
    """(service, part, alerts) for every range: its low-confidence rows whose ordinal is a multiple of ``every``."""
    older = Window.partitionBy("service").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = F.transform(F.arrays_zip("low_seq", "low_place", "low_value"), lambda r: F.struct(
        r["low_seq"].alias("seq"), (r["low_place"] + F.col("older")).alias("ordinal"), r["low_value"].alias("value")))
    return index.withColumn("older", F.coalesce(F.sum("rows").over(older), F.lit(0))).select(
        "service", "part", F.filter(rows, lambda r: r["ordinal"] % every == 0).alias("alerts"))


def alert_rows(numbered: DataFrame) -> DataFrame:
    return numbered.select("service", F.explode("alerts").alias("a")).select(
        "service", "a.seq", "a.ordinal", F.lit("info").alias("level"), F.lit("confidence").alias("metric"), "a.value",
        F.lit(M.LOW_CONFIDENCE).alias("threshold"), F.lit("Low confidence prediction detected").alias("message"))


def monitor_batch(out_dir: str):
    """Outputs of a micro-batch: changed index entries, statistics of their services, and renumbered alerts."""
    def outputs(changed: DataFrame, batch_id: int) -> dict:
        spark = changed.sparkSession

        def affected(entries: DataFrame) -> DataFrame:
            """The newest entries of all services that changed, and from which range on."""
            first = entries.groupBy("service").agg(F.min("part").alias("first"))
            return latest_per_key(read_batches(spark, out_dir, "index"), ["service", "part"]).join(first, "service")

        def alert_events(_: DataFrame) -> DataFrame:
            numbered = alert_rows(spark.read.parquet(f"{out_dir}/numbered/batch_id={batch_id}"))
            return numbered.select(F.to_json(F.struct(
                "service", F.lit("monitoring_alert").alias("event"), F.lit(1).alias("version"), "level", "message", "metric",
                "value", "threshold", "seq", "ordinal")).alias("line"))

        def renumbered(entries: DataFrame) -> DataFrame:
            found = affected(entries)
            return numbered_alerts(found).join(found.select("service", "part", "first"), ["service", "part"]).where(
                "part >= first").drop("first")

        return {"index": changed, "stats": lambda entries: window_statistics(affected(entries)),
                "numbered": renumbered, "alert_events": alert_events,
                "stats_events": lambda _: stats_events(
                    spark.read.parquet(f"{out_dir}/stats/batch_id={batch_id}")).select("line")}

    return outputs


def range_width(predictions: DataFrame, path: str) -> int:
    """Width of the ranges in sequence numbers, which may lie far apart; kept under ``path`` for later runs."""
    spark = predictions.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        span = (F.max("seq") - F.min("seq") + 1).cast("decimal(20,0)")
        width = F.ceil(span * RANGE_WIDTH / F.count(F.lit(1))).cast("bigint")
        predictions.agg(F.greatest(F.coalesce(width, F.lit(0)), F.lit(RANGE_WIDTH)).alias("width")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["width"]


def start_monitor(predictions: DataFrame, width: int, out_dir: str, checkpoint: str) -> None:
    ranges = M.scored(predictions).select("service", F.expr(f"seq div {width}").alias("part"), "seq", "probability")
    index = ranges.groupBy("service", "part").applyInPandasWithState(
        range_index(), INDEX_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(index.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir, monitor_batch(out_dir))),
                        checkpoint)


STATS_COLUMNS = ("service", "total_predictions", "positive_predictions", "negative_predictions", "positive_ratio",
                 "avg_confidence", "confidence_std", "low_confidence_count", "lifetime_count")


def monitor_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alerts that hold after all that the monitor has read."""
    return alert_rows(latest_per_key(read_batches(spark, f"{work_dir}/out", "numbered"), ["service", "part"]))


def stream_prediction_monitor(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                              source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Run the monitor over the prediction table as a stream; returns the final statistics.

    Files may come in any order. A call with the ``work_dir`` of an earlier one resumes where that stopped.
    """
    work = work_dir or new_work_dir(spark, "stream_monitor")
    stream = table_stream(spark, data_dir, "predictions", max_files_per_trigger, path=source)
    width = range_width(spark.read.parquet(source or table_path(data_dir, "predictions")), f"{work}/range_width")
    start_monitor(stream, width, f"{work}/out", f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, f"{work}/out", "stats"), ["service"]).select(*STATS_COLUMNS)


RESET_MESSAGES = ("Resetting monitoring state", "Resetting spam monitoring state")
RESET_COLUMNS = ("service", "last_reset", "total_predictions", "positive_predictions", "positive_ratio",
                 "avg_confidence", "confidence_std", "low_confidence_count", "lifetime_count")


def reset_events(lines: DataFrame) -> DataFrame:
    """``(service, ts)`` of monitoring resets logged by a service's container."""
    c, line = F.col("container"), F.col("line")
    logged = reduce(Column.__or__, [line.contains(message) for message in RESET_MESSAGES])
    return lines.where(c.startswith("deployment-") & logged).select(
        F.substring(c, len("deployment-") + 1, 1 << 30).alias("service"), "ts")


def since_reset(scored: DataFrame, last: DataFrame) -> DataFrame:
    """The predictions later than their service's last reset."""
    return scored.join(last, "service", "left").where(
        F.col("last_reset").isNull() | (F.col("ts") > F.col("last_reset"))).drop("last_reset")


def stats_after_reset(scored: DataFrame, last: DataFrame, window: int = M.WINDOW_SIZE) -> DataFrame:
    """Per service with scored predictions: stats over those later than its last reset, or zeros."""
    live = since_reset(scored, last)
    lifetime = live.groupBy("service").agg(F.count(F.lit(1)).alias("lifetime_count"))
    stats = M.window_stats(M.last_n(live, n=window), lifetime)
    out = scored.select("service").distinct().join(last, "service", "left").join(stats, "service", "left")
    return out.select(*RESET_COLUMNS).fillna(0, list(RESET_COLUMNS[2:]))


def settled(arrived: DataFrame, batch_id: int) -> dict[str, DataFrame]:
    """Statistics and alerts of all that arrived up to a micro-batch."""
    last = arrived.where(F.col("kind") == "reset").groupBy("service").agg(F.max("ts").alias("last_reset"))
    scored = arrived.where(F.col("kind") == "prediction").select("service", "seq", "ts", "probability")
    return {"stats": stats_after_reset(scored, last), "alerts": M.low_confidence_alerts(since_reset(scored, last))}


def stream_monitor_reset(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         predictions: str | None = None, logs: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Monitor statistics restarted at each service's latest logged reset, over both streams.

    A late reset may leave any earlier prediction in the window, so the scored predictions and the
    resets are kept in a table that grows with each micro-batch. Window, counter and alerts
    are taken from what the latest reset leaves of it, in whatever order the rows arrived. A call
    with the ``work_dir`` of an earlier one resumes where that stopped.
    """
    work = work_dir or new_work_dir(spark, "stream_monitor_reset")
    scores = M.scored(table_stream(spark, data_dir, "predictions", max_files_per_trigger, path=predictions)).select(
        F.lit("prediction").alias("kind"), "service", "seq", "ts", "probability")
    resets = reset_events(read_container_logs(
        table_stream(spark, data_dir, "container_logs", max_files_per_trigger, path=logs))).select(
        F.lit("reset").alias("kind"), "service", "ts")
    rows = scores.unionByName(resets, allowMissingColumns=True)
    run_until_caught_up(rows.writeStream.foreachBatch(batch_writer(f"{work}/out", lambda df, _: {"arrived": df})),
                        f"{work}/checkpoint")
    newest = max(int(name.partition("=")[2]) for name in list_dirs(spark, f"{work}/out/arrived"))
    batch_writer(f"{work}/settled", settled)(read_batches(spark, f"{work}/out", "arrived"), newest)
    return spark.read.parquet(f"{work}/settled/stats/batch_id={newest}")
