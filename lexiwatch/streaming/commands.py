"""Prediction monitors that obey operators' commands, and the log of what each command found."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.operators import monitor as M
from lexiwatch.operators.commands import REBUILD, command_log, with_reference
from lexiwatch.operators.logistic import sigmoid
from lexiwatch.plans.sentiment import score_with_stored_model
from lexiwatch.session import list_dirs, new_work_dir
from lexiwatch.sources.model_store import StoredLinearModel
from lexiwatch.sources.tables import read_table
from lexiwatch.streaming.common import batch_writer, read_batches, run_until_caught_up, table_stream
from lexiwatch.streaming.refresh import ServingModels


def rebuilt_references(models: ServingModels, rebuilds: DataFrame, texts: DataFrame) -> DataFrame:
    """``(service, command_time, run_id, reference_share)`` of rebuilds.

    A rebuild scores ``texts`` with the model that serves at its time. Models that share their weights do
    so once, whatever the number of rebuilds; without a model both values are null.
    """
    assigned, met = models.assign(rebuilds.withColumnRenamed("ts", "received_at"))
    at = assigned.select("service", F.col("received_at").alias("command_time"), "run_id")
    if not met:
        return at.withColumn("reference_share", F.lit(None).cast("double"))
    positive = F.avg((sigmoid(F.col("margin") + F.col("bias")) >= M.POSITIVE_THRESHOLD).cast("double"))
    shares = [score_with_stored_model(model, texts, "review_id", "text").select("margin").crossJoin(runs).groupBy("run_id").agg(
        positive.alias("reference_share")) for model, runs in models.by_weights(texts.sparkSession, met)]
    return at.join(reduce(DataFrame.unionByName, shares), "run_id", "left")


def command_events(log: DataFrame) -> DataFrame:
    """An event per command, naming what it found."""
    return log.select(F.to_json(F.struct("service", F.lit("monitor_command").alias("event"), F.lit(1).alias("version"),
                                         *[c for c in log.columns if c != "service"])).alias("line"))


def obey_commands(spark: SparkSession, data_dir: str, commands: DataFrame, load: Callable[[str], StoredLinearModel],
                  texts: DataFrame, max_files_per_trigger: int | None = None, predictions: str | None = None,
                  work_dir: str | None = None) -> DataFrame:
    """Read predictions and ``commands`` as streams and log what each command found.

    ``commands`` is a stream of ``service``, ``ts`` and ``command``; a repeated one counts once. ``load`` returns a
    run's model, and ``texts`` (``review_id``, ``text``) are scored for the reference. Since a late command
    moves the bounds of periods long past, scored predictions are kept in a table that grows with each
    micro-batch, and the log is settled from it once the streams are caught up. A call with the ``work_dir`` of an
    earlier one resumes where that stopped.
    """
    work = work_dir or new_work_dir(spark, "stream_commands")
    scores = M.scored(table_stream(spark, data_dir, "predictions", max_files_per_trigger, path=predictions))
    rows = scores.select("service", "ts", "seq", "probability").unionByName(
        commands.select("service", "ts", "command"), allowMissingColumns=True)
    run_until_caught_up(rows.writeStream.foreachBatch(batch_writer(f"{work}/out", lambda df, _: {"arrived": df})),
                        f"{work}/checkpoint")

    def settled(arrived: DataFrame, _: int) -> dict:
        given = arrived.where("command is not null").select("service", "ts", "command").distinct()
        models = ServingModels(load)
        models.refresh(read_table(spark, data_dir, "runs"))
        references = rebuilt_references(models, given.where(F.col("command") == REBUILD).drop("command"), texts)
        watched = arrived.where("command is null").join(given.select("service").distinct(), "service", "left_semi")
        return {"log": with_reference(command_log(given, watched), references), "events": command_events}

    newest = max(int(name.partition("=")[2]) for name in list_dirs(spark, f"{work}/out/arrived"))
    batch_writer(f"{work}/settled", settled)(read_batches(spark, f"{work}/out", "arrived"), newest)
    return spark.read.parquet(f"{work}/settled/log/batch_id={newest}")
