"""Scoring that follows the production model. Runs and requests are made up for the test."""

import os
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig
from lexiwatch.sources.model_store import StoredLinearModel
from lexiwatch.streaming import commands, refresh
from lexiwatch.streaming.refresh import score_with_refresh


def _model(spark, bias):
    return StoredLinearModel(
        spark.createDataFrame([("good", 0, 1, 1.0)], "term string, term_id int, doc_freq long, idf double"),
        spark.createDataFrame([(0, 1.0)], "term_id int, coef double"), bias, 0.5, CleaningConfig(), (1, 1), 1, 1)


def test_each_request_is_scored_by_the_model_of_its_time(spark):
    data, source, work = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
    tagged = {"stage": "eval", "production": "1"}
    spark.createDataFrame(
        [("a", "1", 10_000, tagged), ("broken", "1", 20_000, tagged), ("b", "2", 30_000, tagged), ("c", "2", 30_000, {"stage": "eval"})],
        "run_id string, experiment_id string, start_time bigint, tags map<string,string>").write.parquet(f"{data}/runs.parquet")
    times = {1: 35, 2: 5, 3: 10, 4: 25, 5: 30, 6: 29}
    requests = spark.createDataFrame(
        [(i, "sentiment-api-1", t, '{"text": "good"}') for i, t in times.items()] + [(7, "sentiment-api-1", 35, "{")],
        "request_id bigint, service string, at int, body string").withColumn("received_at", F.timestamp_seconds("at")).drop("at")
    for part in range(3):  # the first request comes again in every file
        requests.where((F.col("request_id") % 3 == part) | (F.col("request_id") == 1)).coalesce(1).write.parquet(f"{source}/part={part}")
    loads = []

    def load(run_id):
        loads.append(run_id)
        if run_id == "broken":
            raise OSError("no such model")
        return _model(spark, {"a": 0.0, "b": -5.0}[run_id])

    def run():
        out = score_with_refresh(spark, data, load, max_files_per_trigger=1, source=source, work_dir=work)
        return {r.request_id: (r.run_id, r.label) for r in out.collect()}

    want = {1: ("b", 0), 2: (None, None), 3: ("a", 1), 4: ("a", 1), 5: ("b", 0), 6: ("a", 1)}
    assert run() == want and sorted(loads) == ["a", "b", "broken"]
    events = spark.read.parquet(f"{work}/out/events")
    assert {r.request_id for r in events.collect()} == {1, 3, 4, 5, 6} and events.count() == 5
    last = max(int(n) for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # a crash after the last outputs, before their commit
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    assert run() == want and spark.read.parquet(f"{work}/out/results").count() == len(want)


def test_runs_with_the_same_weights_are_scored_together(spark, monkeypatch):
    first, calls = _model(spark, 0.0), []
    biases = {f"run{i:02d}": i - 10.0 for i in range(20)}
    models = refresh.ServingModels(lambda run: replace(first, bias=biases[run]))
    models.switches = [(i * 1000, run) for i, run in enumerate(biases)]
    score = refresh.score_with_stored_model
    for module in (refresh, commands):
        monkeypatch.setattr(module, "score_with_stored_model", lambda *a: calls.append(1) or score(*a))
    valid = spark.range(20).select(F.col("id").alias("request_id"), F.lit("s").alias("service"), F.lit("good").alias("text"),
                                   F.timestamp_seconds("id").alias("received_at"))
    got = {r.run_id: (r.request_id, r.label) for r in refresh.scored_by_time(models, valid).collect()}
    assert got == {run: (i, int(1 + bias >= 0)) for i, (run, bias) in enumerate(biases.items())} and len(calls) == 1
    rebuilds = valid.select("service", F.col("received_at").alias("ts"))
    texts = spark.createDataFrame([(1, "good"), (2, "bad")], "review_id int, text string")
    shares = {r.run_id: r.reference_share for r in commands.rebuilt_references(models, rebuilds, texts).collect()}
    assert shares == {run: ((1 + bias >= 0) + (bias >= 0)) / 2 for run, bias in biases.items()} and len(calls) == 2
