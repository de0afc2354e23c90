"""Scoring streams that follow the production model.

``ServingModels`` knows from the run history which run was in production at which time, and
loads a run's model when a request first needs it. Requests are scored by the model of their
own time, so it makes no difference when, how often or in which batch they arrive.

Models that share their weights and differ in bias and threshold alone are scored together, so the
work grows with the number of different weights and not with the number of runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.operators import requests as R
from lexiwatch.operators.logistic import sigmoid
from lexiwatch.operators.runs import production_changes
from lexiwatch.plans.sentiment import score_with_stored_model
from lexiwatch.plans.serving import SENTIMENT_PREFIX
from lexiwatch.session import new_work_dir
from lexiwatch.sources.model_store import StoredLinearModel
from lexiwatch.sources.tables import read_table
from lexiwatch.streaming.common import batch_writer, read_batches, run_until_caught_up, table_stream
from lexiwatch.streaming.scoring import unanswered


class ServingModels:
    """The models of one stage over time. A run whose model cannot be loaded never takes over."""

    def __init__(self, load: Callable[[str], StoredLinearModel], stage: str = "eval"):
        self.load, self.stage = load, stage
        self.models: dict[str, StoredLinearModel | None] = {}
        self.switches: list[tuple[int, str]] = []

    def refresh(self, runs: DataFrame) -> None:
        """Read the switches so far, one per change of the production model."""
        changes = production_changes(runs).where(F.col("stage") == self.stage).select("from_time", "run_id").collect()
        self.switches = sorted((c["from_time"], c["run_id"]) for c in changes)

    def run_at(self, t: Column) -> Column:
        """The run that serves at ``t``; null before the first."""
        usable = [s for s in self.switches if self.models.get(s[1], True) is not None]
        if not usable:
            return F.lit(None).cast("string")
        starts, runs = np.array([at * 1000 for at, _ in usable], np.int64), pa.array([None] + [run for _, run in usable], pa.string())

        def serving(times: pa.Array) -> pa.Array:
            known = pc.fill_null(times, np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            return runs.take(pa.array(np.searchsorted(starts, known, side="right")))

        return F.arrow_udf(serving, "string")(F.unix_micros(t))

    def assign(self, valid: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add ``run_id``, and list the runs met; all of them are loaded."""
        while True:
            assigned = valid.withColumn("run_id", self.run_at(F.col("received_at")))
            met = [r["run_id"] for r in assigned.select("run_id").distinct().collect() if r["run_id"]]
            for run in set(met) - set(self.models):
                try:
                    self.models[run] = self.load(run)
                except Exception:
                    logging.getLogger(__name__).exception("no model for run %s; the one before it stays", run)
                    self.models[run] = None
            if all(self.models[run] is not None for run in met):
                return assigned, sorted(met)

    def by_weights(self, spark: SparkSession, runs: list[str]) -> Iterator[tuple[StoredLinearModel, DataFrame]]:
        """Each model with other weights, without its bias, and ``(run_id, bias, threshold)`` of the runs that share it."""
        shared: dict[tuple, list[str]] = {}
        for run in runs:
            m = self.models[run]
            shared.setdefault((id(m.vocabulary), id(m.coefficients), m.cleaning, m.ngram_range), []).append(run)
        for alike in shared.values():
            settings = [(run, float(self.models[run].bias), float(self.models[run].threshold)) for run in alike]
            yield (replace(self.models[alike[0]], bias=0.0),
                   F.broadcast(spark.createDataFrame(settings, "run_id string, bias double, threshold double")))


def scored_by_time(models: ServingModels, valid: DataFrame) -> DataFrame:
    """``(request_id, service, received_at, run_id, probability, label)`` of valid requests."""
    assigned, met = models.assign(valid)
    columns = ("service", "received_at", "run_id")
    parts = [assigned.where("run_id is null").select(
        "request_id", *columns, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("label"))]
    for model, runs in models.by_weights(valid.sparkSession, met):
        scored = score_with_stored_model(model, assigned.join(runs, "run_id"), "request_id", "text",
                                         (*columns, "bias", "threshold"))
        parts.append(scored.withColumn("probability", sigmoid(F.col("margin") + F.col("bias"))).select(
            "request_id", *columns, "probability", (F.col("probability") >= F.col("threshold")).cast("int").alias("label")))
    return reduce(DataFrame.unionByName, parts)


def events(results: DataFrame) -> DataFrame:
    """A prediction event per scored request, naming the run that scored it."""
    event = F.struct("service", F.lit("prediction").alias("event"), F.lit(1).alias("version"), "probability", "label",
                     "run_id")
    return results.where(F.col("run_id").isNotNull()).select("request_id", F.to_json(event).alias("line"))


def score_with_refresh(spark: SparkSession, data_dir: str, load: Callable[[str], StoredLinearModel],
                       max_files_per_trigger: int | None = None, source: str | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Score the sentiment requests as a stream, each with the model in production when it was received.

    ``load`` returns a run's model. Every micro-batch reads the run history anew. A call with the
    ``work_dir`` of an earlier one resumes where that stopped.
    """
    work = work_dir or new_work_dir(spark, "stream_refresh")
    models = ServingModels(load)

    def fn(batch: DataFrame, batch_id: int) -> dict:
        models.refresh(read_table(spark, data_dir, "runs"))
        parsed = R.parse_requests(unanswered(batch, batch_id, f"{work}/out"), keep=("received_at",))
        return {"parsed": parsed.where("valid"), "results": lambda valid: scored_by_time(models, valid),
                "events": lambda _: events(spark.read.parquet(f"{work}/out/results/batch_id={batch_id}"))}

    stream = table_stream(spark, data_dir, "requests", max_files_per_trigger, path=source).where(
        F.col("service").startswith(SENTIMENT_PREFIX))
    run_until_caught_up(stream.writeStream.foreachBatch(batch_writer(f"{work}/out", fn)), f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", "results").dropDuplicates(["request_id"]).select(
        "request_id", "service", "run_id", "probability", "label")


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each experiment's production model changes, over the run history."""
    return production_changes(read_table(spark, data_dir, "runs"))
