"""JSON bodies, replies and log records. All records are made up for the tests."""

import json

from pyspark.sql import functions as F

from lexiwatch.operators.logs import parse_events, read_container_logs
from lexiwatch.operators.requests import normalize_replies, parse_requests


def test_bodies(spark):
    bodies = {'{"text": "a", "text": "b"}': ("b", None), '{"text": "a", "x": 1, "x": [2]}': ("a", None), '{"text": ""}': ("", None),
              '{"text": "\\u00e9\\n"}': ("é\n", None), '{"text": "a"} {}': (None, "malformed"), "[1]": (None, "not_object"),
              '{"txt": "a"}': (None, "missing_text"), '{"text": null}': (None, "text_not_string"), '{"text": 1}': (None, "text_not_string")}
    rows = [(i, "s", b) for i, b in enumerate(bodies)]
    got = parse_requests(spark.createDataFrame(rows + rows[:2], "request_id bigint, service string, body string"))
    assert {r.request_id: (r.text, r.reason) for r in got.collect()} == dict(enumerate(bodies.values()))


def test_reply_labels_keep_their_text(spark):
    labels = {"1e2": "1e2", "1.50": "1.50", "-0.0": "-0.0", "[7.0, 2]": "7.0", "true": "true", '"x 1.50"': "x 1.50", "12345678901234567890": "12345678901234567890",
              '{"b": 1, "a": 2}': '{"b":1,"a":2}'}
    rows = [(i, "s", f'{{"note 3": "say \\"1.0\\" 2", "n": 2.0, "label": {v}}}') for i, v in enumerate(labels)]
    got = normalize_replies(spark.createDataFrame(rows, "request_id bigint, service string, reply string"))
    assert {r.request_id: r.label for r in got.collect()} == dict(enumerate(labels.values()))


def test_log_records(spark):
    def record(time="2026-03-02T10:00:00.5Z", log="hello\n"):
        return json.dumps({"log": log, "stream": "stdout", "time": time})

    raw = [record(), record("2026-03-02t10:00:00.5z"), record("2026-03-02t12:00:00.5+02:00"), record()[:-1] + ', "stream": "stderr"}',
           record("yesterday"), record(log=5), "{"]
    frame = spark.createDataFrame([(i, "/c", r) for i, r in enumerate(raw)], "line_id bigint, container string, raw string")
    got = {r.line_id: r for r in read_container_logs(frame).withColumn("us", F.unix_micros("ts")).collect()}
    assert set(got) == {0, 1, 2, 3} and len({r.us for r in got.values()}) == 1
    assert got[3].stream == "stderr"


def test_records_are_parsed_once(spark):
    frame = spark.createDataFrame([(1, "/c", "{}")], "line_id bigint, container string, raw string")
    events = parse_events(read_container_logs(frame)).where("is_event and event = 'prediction' and probability > 0.5")
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("parsejson" in line.lower() for line in filters)
