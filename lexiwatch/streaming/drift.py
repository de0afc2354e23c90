"""Streaming input-drift monitor: an hourly report on each service's newest valid texts.

A report for the hour ending at h looks at the service's newest ``window`` requests received
before h. So the monitor keeps the newest ``window`` requests of every service and hour, in
folders by day, and an index of how many there are. From the index a micro-batch learns which
reports its requests change, however late they arrive, and which hours these reports look at; it
reads the texts of those days only. The newest report per service and hour is the settled one, so
the result does not depend on how the stream is cut.

The index is read whole: it has a short row per service, hour and micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.functions.timeparts import utc_day, utc_hour_end
from lexiwatch.operators import drift as D
from lexiwatch.plans.drift import INPUT_WINDOW, MIN_ROWS, P_THRESHOLD, drift_report_events, input_baseline
from lexiwatch.plans.sentiment import sentiment_stages
from lexiwatch.plans.serving import valid_sentiment_requests
from lexiwatch.session import new_work_dir, path_exists
from lexiwatch.streaming.common import batch_writer, latest_per_key, read_batches, run_until_caught_up, table_stream

KEYS = ["service", "check_time"]
REQUESTS_SCHEMA = ("service string, check_time timestamp, received_at timestamp, request_id bigint, text string, "
                   "batch_id int, day date")


def newest_per_hour(requests: DataFrame, window: int = INPUT_WINDOW) -> DataFrame:
    """The newest ``window`` requests of each service and hour; the newest has ``age`` 1."""
    w = Window.partitionBy(*KEYS).orderBy(F.desc("received_at"), F.desc("request_id"))
    return requests.withColumn("age", F.row_number().over(w)).where(F.col("age") <= window)


def stored_requests(spark: SparkSession, out_dir: str, days: DataFrame) -> DataFrame:
    """The requests kept so far of the days in column ``day``; no other day's folder is read."""
    found = [r["day"] for r in days.select("day").distinct().collect()]
    return spark.read.schema(REQUESTS_SCHEMA).parquet(f"{out_dir}/requests").where(F.col("day").isin(found))


def new_requests(valid: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """The newest requests per hour of a micro-batch, without retries of those kept before."""
    arrived = valid.dropDuplicates(["request_id"]).select(
        "service", utc_hour_end(F.col("received_at")).alias("check_time"), "received_at", "request_id", "text",
        utc_day(F.col("received_at")).alias("day"))
    if path_exists(valid.sparkSession, f"{out_dir}/requests"):  # a retry repeats the whole row, its time included
        kept = stored_requests(valid.sparkSession, out_dir, arrived).where(F.col("batch_id") < batch_id)
        arrived = arrived.join(kept.select("request_id"), "request_id", "left_anti")
    return newest_per_hour(arrived).select("service", "check_time", "received_at", "request_id", "text", "day")


def hours_to_read(index: DataFrame, batch_id: int, window: int = INPUT_WINDOW) -> DataFrame:
    """``(service, check_time, last, changed)`` of the hours that the changed reports look at.

    Requests are numbered by age within their service, and ``last`` is the number of an hour's newest
    one. The hour's report covers the numbers from last - window + 1 on; it has ``changed`` if
    these reach back to an hour with new requests.
    """
    in_order = Window.partitionBy("service").orderBy("check_time")
    until = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    last = F.col("last")
    hours = index.where(F.col("batch_id") <= batch_id).groupBy(*KEYS).agg(
        F.least(F.sum("rows"), F.lit(window)).alias("rows"), (F.max("batch_id") == batch_id).alias("new"))
    return (hours.withColumn("last", F.sum("rows").over(until))
            .withColumn("changed", F.coalesce(F.max(F.when(F.col("new"), last)).over(until) > last - window, F.lit(False)))
            .withColumn("next", F.min(F.when(F.col("changed"), last)).over(onward))
            .where(last > F.col("next") - window).select(*KEYS, "last", "changed"))


def hourly_reports(job, base, requests: DataFrame, hours: DataFrame, window: int = INPUT_WINDOW) -> DataFrame:
    """The drift reports of all ``changed`` hours."""
    closes: Column = F.when(F.col("changed") & (F.col("age") == 1), F.col("check_time"))
    placed = newest_per_hour(requests, window).join(hours, KEYS).select(
        "service", "request_id", "text", (F.col("last") - F.col("age") + 1).alias("position"), closes.alias("ends"))
    tests = D.sliding_ks(job.text_vectors(placed, "request_id", "text"), "service", base.counts, base.n, base.n_features,
                         window).withColumnRenamed("ends", "check_time")
    sizes = hours.where("changed").select(*KEYS, F.least("last", F.lit(window)).alias("m"))
    return D.drift_report(tests, sizes, KEYS, base.n_features, P_THRESHOLD, MIN_ROWS)


def report_batch(job, base, out_dir: str):
    def fn(valid: DataFrame, batch_id: int) -> dict:
        spark = valid.sparkSession

        def written(name: str) -> DataFrame:
            return spark.read.parquet(f"{out_dir}/{name}/batch_id={batch_id}")

        def reports(_: DataFrame) -> DataFrame:
            hours = written("hours")
            days = hours.select(utc_day(F.col("check_time") - F.expr("interval 1 hour")).alias("day"))
            return hourly_reports(job, base, stored_requests(spark, out_dir, days), hours)

        return {"requests": new_requests(valid, batch_id, out_dir),
                "index": lambda new: new.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")),
                "hours": lambda _: hours_to_read(read_batches(spark, out_dir, "index"), batch_id),
                "reports": reports, "events": lambda _: drift_report_events(written("reports"))}

    return fn


def stream_drift_monitor(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Hourly drift reports per sentiment service from the request stream.

    A call with the ``work_dir`` of an earlier one resumes where that stopped.
    """
    job = sentiment_stages(spark, data_dir)
    base = input_baseline(job)
    work = work_dir or new_work_dir(spark, "stream_drift")
    stream = table_stream(spark, data_dir, "requests", max_files_per_trigger, path=source)
    valid = valid_sentiment_requests(stream, keep=("received_at",))
    writer = batch_writer(f"{work}/out", report_batch(job, base, f"{work}/out"), partitions={"requests": "day"})
    run_until_caught_up(valid.writeStream.foreachBatch(writer), f"{work}/checkpoint")
    reports = latest_per_key(read_batches(spark, f"{work}/out", "reports"), ["service", "check_time"])
    return reports.select("service", "check_time", "status", "p_value", "drift_score", "drifted_features",
                          "sample_size")
