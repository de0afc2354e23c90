"""Reports and ingestion on a few rows with results worked out by hand. All logs, replies and runs are made up."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from lexiwatch.operators import requests as R
from lexiwatch.operators import runs
from lexiwatch.operators.logs import error_summary
from lexiwatch.plans.logs import ingest_logs


def _log(spark, lines):
    """Wrapped records (line_id, container, time, text)."""
    return spark.createDataFrame(
        [(i, c, json.dumps({"log": text + "\n", "stream": "stderr", "time": t})) for i, c, t, text in lines],
        "line_id bigint, container string, raw string")


def test_error_summary_reads_message_and_exception(spark):
    trace = "10:00 | ERROR |  call failed \nTraceback (most recent call last):\n  File x\nValueError: bad | ERROR | input\n  "
    raw = _log(spark, [
        (1, "/api-1", "2026-03-02T10:00:00Z", trace), (2, "/api-1", "2026-03-02T10:00:00Z", trace),  # delivered twice
        (3, "/api-1", "2026-03-02T12:00:00Z", trace), (4, "/api-1", "2026-03-03T00:00:00Z", "x | ERROR | call failed"),
        (5, "/api-1", "2026-03-03T00:00:00Z", "x | INFO | fine\ny | ERROR | second line"),
        (6, "/api-1", "2026-03-03T00:00:00Z", "x | error | lower case")])
    escaped = spark.createDataFrame(
        [(7, "/api-2", '{"log": "x \\u007c ERROR \\u007c a | ERROR | b", "time": "2026-03-02T10:00:00Z"}')], raw.schema)
    got = {(r.container, r.day.day, r.message, r.exception, r.errors) for r in error_summary(raw.union(escaped)).collect()}
    assert got == {("api-1", 2, "call failed", "ValueError", 2), ("api-1", 3, "call failed", None, 1),
                   ("api-2", 2, "a | ERROR | b", None, 1)}


def test_late_lines_and_reruns_keep_the_log_table_whole(spark):
    table = f"{tempfile.mkdtemp(prefix='run-')}/events"
    first = _log(spark, [(1, "007", "2026-03-02T10:00:00Z", "a"), (2, "b", "2026-03-02T11:00:00Z", "b"),
                         (3, "b", "2026-03-03T10:00:00Z", "c")])
    late = _log(spark, [(4, "b", "2026-03-02T09:00:00Z", "d")])
    for part, want in ((first, {1, 2, 3}), (late, {4}), (first, {1, 2, 3})):
        assert {r.line_id for r in ingest_logs(spark, part, table).collect()} == want
    assert sorted(r.line_id for r in spark.read.parquet(table).collect()) == [1, 2, 3, 4]


def test_reply_labels_keep_their_json_text(spark):
    replies = {'{"label": 1.0}': "1.0", '{"label": {"b": 1, "a": 2}}': '{"b":1,"a":2}', '{"label": null, "class": 0}': "0",
               '{"prediction": [false, 1], "class": "x"}': "false", '{"label": [], "class": "x"}': None,
               '{"label": "ham", "class": "x"}': "ham", '{"probability": 80}': "spam", "[1]": "no row"}
    df = spark.createDataFrame([(i, "spam-api-1", r) for i, r in enumerate(replies)], "request_id int, service string, reply string")
    got = {r.request_id: r.label for r in R.normalize_replies(df).collect()}
    assert got == {i: v for i, v in enumerate(replies.values()) if v != "no row"}


def _runs(spark):
    return spark.createDataFrame(
        [("r1", "1", 10, "FINISHED", {"stage": "eval", "production": "yes"}), ("r2", "1", 20, "FAILED", {"stage": "spam_eval"}),
         ("r3", "1", 30, "FINISHED", {"stage": "train"})],
        "run_id string, experiment_id string, start_time bigint, status string, tags map<string,string>")


def _metrics(spark):
    return spark.createDataFrame([("r1", "f1", 0.5, 0, 1), ("r1", "f1", 0.7, 0, 2), ("r1", "accuracy", 0.9, 0, 1)],
                                 "run_id string, key string, value double, step int, timestamp long")


def test_evaluation_history_counts_each_run_once(spark):
    schema = "run_id string, experiment_id string, stage string, start_time bigint, metrics map<string,double>, logged_at int"
    records = spark.createDataFrame([("new", "1", "eval", 40, {"f1": 0.1}, 1), ("new", "1", "eval", 40, {"f1": 0.2}, 2),
                                     ("r1", "1", "eval", 40, {"f1": 0.3}, 1)], schema)
    got = {r.run_id: (r.stage, r.start_time, r.accuracy, r.f1)
           for r in runs.evaluation_history(_runs(spark), _metrics(spark), records).collect()}
    assert got == {"r1": ("eval", 10, 0.9, 0.7), "r2": ("spam_eval", 20, None, None), "new": ("eval", 40, None, 0.2)}


def test_served_model_report_joins_traffic_with_metrics(spark):
    t = dt.datetime(2026, 3, 2)
    preds = spark.createDataFrame([("r1", "a", t, 0.5), ("r1", "b", t, 0.1), (None, "a", t, 0.9), ("gone", "a", t, 0.9)],
                                  "model_run_id string, service string, ts timestamp, probability double")
    got = {r.model_run_id: r for r in runs.served_model_report(preds, _runs(spark), _metrics(spark)).collect()}
    r = got["r1"]
    assert (r.predictions, r.services, r.positive_share, r.low_confidence_share, r.f1, r.stage, r.in_production) == (
        2, 2, 0.5, 0.5, 0.7, "eval", True)
    assert [(got[k].predictions, got[k].f1, got[k].in_production) for k in (None, "gone")] == [(1, None, False)] * 2
