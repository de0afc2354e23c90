"""Streams equal their batch counterparts whatever the micro-batch cuts, across a restart."""

import json
import os
import tempfile

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_equal
from lexiwatch.operators import monitor as M
from lexiwatch.operators.logs import parse_events, read_container_logs, windowed_event_counts
from lexiwatch.sources.tables import read_table
from lexiwatch.streaming import drift as SD
from lexiwatch.streaming import logs as SL
from lexiwatch.streaming import monitor as SM
from lexiwatch.streaming import scoring as SS
from lexiwatch.streaming.common import run_until_caught_up, table_stream


def _split_by(spark, df, order_col, parts, folder):
    """Write a table as ``parts`` files in arrival order, to feed a stream file by file."""
    # A test table of a few thousand rows: one ordered window is fine here.
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part={p:03d}")
    return folder


def test_prediction_monitor_stream_equals_batch(spark, sf0001):
    preds = read_table(spark, sf0001, "predictions")
    src = tempfile.mkdtemp(prefix="run-")
    staged = os.path.join(src, "predictions")
    _split_by(spark, preds, "seq", 4, staged)
    work = tempfile.mkdtemp(prefix="run-")
    stream_src = os.path.join(src, "stream")
    os.makedirs(stream_src)
    # First run sees two files, the restart sees all four: state must carry over.
    for p in (1, 2):
        os.symlink(f"{staged}/part={p:03d}", f"{stream_src}/part={p:03d}")
    SM.stream_prediction_monitor(spark, sf0001, max_files_per_trigger=1, source=stream_src, work_dir=work)
    for p in (3, 4):
        os.symlink(f"{staged}/part={p:03d}", f"{stream_src}/part={p:03d}")
    final = SM.stream_prediction_monitor(spark, sf0001, max_files_per_trigger=1, source=stream_src, work_dir=work)
    batch = M.prediction_stats(preds)
    cols = list(SM.STATS_COLUMNS)
    rows_equal(final.collect(), [tuple(r[c] for c in cols) for r in batch.select(*cols).collect()], cols)
    alerts = SM.monitor_alerts(spark, work)
    assert sorted(alerts.collect()) == sorted(M.low_confidence_alerts(preds).select(*alerts.columns).collect())


def test_prediction_monitor_takes_files_in_any_order(spark, monkeypatch):
    # Predictions made up for the test: more than a window for one service, ranges without rows, and missing scores.
    monkeypatch.setattr(SM, "RANGE_WIDTH", 700)
    rows = [(i + 5000 * (i > 3000), f"sentiment-api-0{1 + (i % 5 == 0)}", None if i % 50 == 0 else float("nan") if i % 51 == 0 else (i * 37 % 101) / 100)
            for i in range(4000)]
    preds = spark.createDataFrame(rows, "seq bigint, service string, probability double")
    src, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name, part in enumerate([2, 0, 3, 1]):  # rows of each quarter, and a few of all, in files out of order
        preds.where(F.when(F.col("seq") % 97 == 0, F.col("seq") % 4).otherwise(F.floor(F.col("seq") / 2250)) == part) \
            .coalesce(1).write.parquet(f"{src}/part={name}")
    final = SM.stream_prediction_monitor(spark, src, max_files_per_trigger=1, source=src, work_dir=work)
    cols = list(SM.STATS_COLUMNS)
    rows_equal(final.collect(), [tuple(r) for r in M.prediction_stats(preds).select(*cols).collect()], cols)
    alerts = SM.monitor_alerts(spark, work)
    assert sorted(alerts.collect()) == sorted(M.low_confidence_alerts(preds).select(*alerts.columns).collect())
    assert alerts.count() > 5


def test_log_metrics_stream_equals_batch(spark, sf0001):
    raw = read_table(spark, sf0001, "container_logs")
    src = tempfile.mkdtemp(prefix="run-")
    _split_by(spark, raw, "line_id", 3, os.path.join(src, "logs"))
    got = SL.stream_log_metrics(spark, sf0001, max_files_per_trigger=1, source=os.path.join(src, "logs"))
    want = windowed_event_counts(parse_events(read_container_logs(raw)))
    cols = ["metric", "service", "window_end", "events"]
    rows_equal(got.collect(), [tuple(r[c] for c in cols) for r in want.select(*cols).collect()], cols)


def _few_requests(spark):
    """Requests made up for the test: hours out of order, a retry, and bodies that are not one JSON object."""
    bodies = ['{"text": "a good film"}', '{"text":"a"} x', '{"text":"a"}{"b":1}', '{"text":"a"},', '{"text": 1}', "null",
              '{"text": "late but valid"}', '{"text": ""}']
    rows = [(i, "sentiment-api-01", f"2026-03-0{2 + i % 3} {23 - 3 * i % 23:02d}:00:00", b, 200, 1.0, None)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows + [rows[0]], "request_id bigint, service string, received_at string, body string, "
                                 "http_status int, latency_ms double, reply string").withColumn(
        "received_at", F.to_timestamp("received_at"))


def test_scoring_stream_loses_nothing_and_resumes(spark, sf0001):
    src, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    rows = _few_requests(spark)
    for part in range(4):  # later files hold earlier requests
        rows.where((F.col("request_id") % 4 == part) | (F.lit(part == 3) & (F.col("request_id") == 0))).coalesce(1).write.parquet(f"{src}/part={part}")
    run = lambda: SS.stream_score_requests(spark, sf0001, max_files_per_trigger=1, source=src, work_dir=work)
    want = {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "text_not_string", 5: "not_object", 6: None, 7: None}
    assert {r.request_id: r.reason for r in run().collect()} == want
    assert spark.read.parquet(f"{work}/out/results").count() == len(want)
    # a crash after the last batch's outputs, before its commit
    last = max(int(n) for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{work}/checkpoint/commits/{name}"):
            os.remove(f"{work}/checkpoint/commits/{name}")
    assert {r.request_id: r.reason for r in run().collect()} == want
    assert spark.read.parquet(f"{work}/out/results").count() == len(want)


def test_a_single_file_is_read_by_its_address(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    stream = table_stream(spark, f"file://{os.path.abspath(sf0001)}", "runs")
    run_until_caught_up(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
    assert spark.read.parquet(f"{work}/out").count() == read_table(spark, sf0001, "runs").count()


def test_drift_monitor_reads_only_the_days_that_a_batch_can_change(spark):
    hour = lambda day: day * 86400
    # 40 days with 200 requests of a service each; the last batch adds one to day 20
    index = spark.createDataFrame([("a", hour(d), 200, 0) for d in range(1, 41)] + [("a", hour(20), 1, 1), ("b", hour(1), 900, 0)],
                                  "service string, at int, rows int, batch_id int").withColumn("check_time", F.timestamp_seconds("at"))
    got = SD.hours_to_read(index, 1).select("service", F.expr("unix_seconds(check_time) div 86400").alias("day"), "last", "changed")
    # day 22 still looks back at day 20, day 23 does not; day 20 looks back at day 18
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 18, 3600, False), ("a", 19, 3800, False), ("a", 20, 4001, True), ("a", 21, 4201, True), ("a", 22, 4401, True)]


def test_drift_monitor_without_requests(spark, sf0001):
    source = tempfile.mkdtemp(prefix="run-")
    read_table(spark, sf0001, "requests").limit(0).coalesce(1).write.parquet(f"{source}/part=0")
    assert SD.stream_drift_monitor(spark, sf0001, source=source).count() == 0


def test_reset_counts_alike_in_any_order_of_arrival(spark, sf0001):
    # Predictions and log lines made up for the test.
    services = ["sentiment-api-01", "spam-api-01", "spam-api-02"]
    scores = [(i, services[i % 3], 60 * i, (i * 37 % 101) / 100) for i in range(900)]
    resets = {"sentiment-api-01": [("Resetting monitoring state...", 9000), ("Resetting monitoring state...", 30000)],
              "spam-api-01": [("Resetting spam monitoring state...", 60 * 400)],
              "spam-api-02": [("Resetting spam monitoring state...", 60 * 900)]}
    lines = [(i, f"/deployment-{s}", json.dumps({"log": f"{m}\n", "stream": "stdout", "time": f"1970-01-01T{t // 3600:02d}:{t // 60 % 60:02d}:00Z"}))
             for i, (s, m, t) in enumerate((s, m, t) for s, found in resets.items() for m, t in found)]
    predictions = spark.createDataFrame(scores, "seq bigint, service string, at int, probability double").withColumn(
        "ts", F.timestamp_seconds("at")).drop("at")
    logs = spark.createDataFrame(lines, "line_id bigint, container string, raw string")
    for order in (1, -1):
        p, c, work = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
        for step, part in enumerate([0, 1, 2, 3][::order]):
            predictions.where(F.floor(F.col("seq") / 225) == part).coalesce(1).write.parquet(f"{p}/part={step}")
            logs.where(F.col("line_id") == part).coalesce(1).write.parquet(f"{c}/part={step}")
        got = {r.service: r for r in SM.stream_monitor_reset(spark, sf0001, 1, p, c, work).collect()}
        assert set(got) == set(services)
        for service, found in resets.items():
            left = [x for _, s, t, x in scores if s == service and t > max(t for _, t in found)]
            conf = np.abs(np.array(left or [0.5]) - 0.5) * 2
            r = got[service]
            assert (r.total_predictions, r.lifetime_count) == (len(left), len(left))
            assert r.positive_predictions == sum(x >= 0.5 for x in left) and r.last_reset is not None
            assert abs(r.avg_confidence - conf.mean()) < 1e-9 and abs(r.confidence_std - conf.std()) < 1e-9
        assert {r.service for r in spark.read.parquet(f"{work}/settled/alerts").collect()} <= {"sentiment-api-01", "spam-api-01"}


def test_ranges_hold_many_predictions_however_far_apart(spark):
    preds = spark.range(20_000).select((F.col("id") * 10**12).alias("seq"))
    width = SM.range_width(preds, f"{tempfile.mkdtemp(prefix='run-')}/width")
    assert preds.select(F.expr(f"seq div {width}")).distinct().count() <= 4


def test_scoring_stores_parsed_requests_first(spark):
    batch = _few_requests(spark)
    outputs = SS.score_batch(lambda parsed: parsed, tempfile.mkdtemp(prefix="run-"))(batch, 0)
    assert next(iter(outputs)) == "parsed" and outputs["parsed"].count() == 8
