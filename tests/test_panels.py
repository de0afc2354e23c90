"""Dashboard panels from a log stream with late lines, against ranges counted line by line."""

import datetime as dt
import json
import tempfile

from lexiwatch.operators import logs as L
from lexiwatch.plans import logs
from lexiwatch.streaming.panels import stream_dashboard_panels
from pyspark.sql import functions as F

START = dt.datetime(2026, 3, 2, 23, 50, tzinfo=dt.timezone.utc)


def _event(**fields):
    return json.dumps(fields)


# log lines made up for the test: seconds after START, container, line
LINES = [
    (0, "deployment-sentiment-api-1", "INFO Predicted sentiment: positive"),
    (60, "deployment-sentiment-api-1", "INFO Predicted sentiment: negative"),
    (61, "deployment-sentiment-api-1", _event(event="prediction", service="s", probability=0.25)),
    (200, "deployment-sentiment-api-1", _event(event="prediction", service="s", probability=0.75)),
    (900, "deployment-sentiment-api-1", _event(event="drift_report", service="s", status="drift_detected")),
    (900, "deployment-spam-api-1", 'INFO "POST /predict HTTP/1.1" 200 OK'),
    (901, "deployment-spam-api-1", 'INFO "POST /predict HTTP/1.1" 307'),
    (30, "deployment-sentiment-api-1", "INFO Predicted sentiment: positive"),  # 15 minutes late
]


def _expected():
    counted = {
        ("predictions_per_hour", "sentiment-api-1", 3600): [(0, 1), (60, 1), (30, 1)],
        ("predictions_per_second", "sentiment-api-1", 300): [(0, 1), (60, 1), (30, 1)],
        ("probability", "s", 300): [(61, 0.25), (200, 0.75)],
        ("drift_per_second", "s", 300): [(900, 1)],
        ("http_ok", "spam-api", 60): [(900, 1)],
        ("http_error", "spam-api", 60): [(901, 1)],
    }
    out = {}
    for (panel, series, seconds), lines in counted.items():
        for t in range(0, 6000, 60):
            xs = [x for at, x in lines if t - seconds < at <= t]
            if xs:
                value = len(xs) / 300 if "second" in panel else sum(xs) / len(xs) if panel == "probability" else len(xs)
                out[panel, series, t] = value
    return out


def test_late_lines_correct_every_range_and_a_stop_changes_nothing(spark):
    source, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def deliver(part, lines):
        rows = [(10 * part + i, container, json.dumps({
            "log": line + "\n", "stream": "stdout", "time": (START + dt.timedelta(seconds=at)).strftime("%Y-%m-%dT%H:%M:%SZ")}))
            for i, (at, container, line) in enumerate(lines)]
        spark.createDataFrame(rows, "line_id bigint, container string, raw string").coalesce(1).write.parquet(f"{source}/part={part}")
        return stream_dashboard_panels(spark, source, 1, source=source, work_dir=work)

    deliver(0, LINES[:4])
    deliver(1, LINES[4:6])
    found = {(r.panel, r.series, round(r.us / 1e6 - START.timestamp())): r.value
             for r in deliver(2, LINES[6:]).withColumn("us", F.unix_micros("eval_time")).collect()}
    want = _expected()
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) < 1e-12 for k in want)


def test_panels_meet_the_windowed_counts(spark, sf0001):
    panels = stream_dashboard_panels(spark, sf0001).cache()
    hours = panels.where("panel = 'predictions_per_hour' and minute(eval_time) = 0").select(
        "series", "eval_time", F.col("value").cast("bigint"))
    counts = logs.windowed_event_counts(spark, sf0001).where("metric = 'predictions'").select("service", "window_end", "events")
    assert counts.count() > 0 and counts.exceptAll(hours).count() == hours.exceptAll(counts).count() == 0
    assert {r.panel for r in panels.select("panel").distinct().collect()} <= set(L.PANELS)
