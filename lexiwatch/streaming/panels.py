"""Dashboard panels kept current from the container log stream.

Every panel is evaluated at each whole minute over a trailing range, so a line counts in
many overlapping ranges. A micro-batch adds its lines' sums to the evaluation times they
belong to and writes these times' new values. Sums only ever grow, so a line counts however
late it comes, and no watermark or open state is needed: what a batch adds to is read back
from the days that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.timeparts import utc_day
from lexiwatch.operators import logs as L
from lexiwatch.session import new_work_dir
from lexiwatch.streaming.common import batch_writer, latest_per_key, read_batches, run_until_caught_up
from lexiwatch.streaming.logs import stream_events

KEYS = ["panel", "series", "eval_time"]


def _panel_updates(out_dir: str):
    """Per batch: ``sums``, what its lines add to each evaluation time, and ``panels``, the values that result."""

    def outputs(rows: DataFrame, batch_id: int) -> dict:
        sums = L.panel_sums(rows).withColumn("day", utc_day(F.col("eval_time"))).sort("day")

        def panels(added: DataFrame) -> DataFrame:
            # one entry for each calendar day in the batch; the files' statistics skip the others
            days = [r.day for r in added.select("day").distinct().collect()]
            so_far = read_batches(added.sparkSession, out_dir, "sums").where(
                (F.col("batch_id") <= batch_id) & F.col("day").isin(days))
            return so_far.groupBy(*KEYS).agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"), F.max("batch_id").alias("newest")).where(
                F.col("newest") == batch_id).select(*KEYS, L.panel_value(F.col("n"), F.col("total")).alias("value"))

        return {"sums": sums, "panels": panels}

    return outputs


def stream_dashboard_panels(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                            source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Each panel's value per series and minute; a call with the ``work_dir`` of an earlier one resumes there.

    Minutes whose trailing range holds no line that counts have no row.
    """
    work = work_dir or new_work_dir(spark, "stream_dashboard_panels")
    rows = L.panel_rows(stream_events(spark, data_dir, max_files_per_trigger, source))
    out = f"{work}/out"
    run_until_caught_up(rows.writeStream.foreachBatch(batch_writer(out, _panel_updates(out))), f"{work}/checkpoint")
    return latest_per_key(read_batches(spark, out, "panels"), KEYS).select(*KEYS, "value")
