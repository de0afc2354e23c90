"""Count-window monitoring, alerts, logs and run selection on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from lexiwatch.operators import logs as L
from lexiwatch.operators import monitor as M
from lexiwatch.operators import runs as R
from lexiwatch.operators.ranking import running_totals


def _preds(spark, probs, service="sentiment-api-01", start=1):
    return spark.createDataFrame([(start + i, service, float(p) if p is not None else None)
                                  for i, p in enumerate(probs)], "seq long, service string, probability double")


def test_stats_counts_and_confidence(spark):
    s = M.prediction_stats(_preds(spark, [0.7] * 20 + [0.3] * 10)).first()
    assert (s.total_predictions, s.positive_predictions, s.negative_predictions) == (30, 20, 10)
    assert abs(s.avg_confidence - 0.4) < 1e-12 and s.low_confidence_count == 30 and s.lifetime_count == 30


def test_window_cap_and_alert_at_hundredth_row(spark):
    df = _preds(spark, [0.5] * 150)
    assert M.prediction_stats(df, n=100).first().total_predictions == 100
    alerts = M.low_confidence_alerts(df).collect()
    assert [a.ordinal for a in alerts] == [100]
    confident = _preds(spark, [0.5] * 99 + [0.95])
    assert M.low_confidence_alerts(confident).count() == 0


def test_confidence_boundaries(spark):
    df = _preds(spark, [0.2, 0.8, 0.5, None, float("nan")])
    rows = df.select("seq", M.confidence(F.col("probability")).alias("c"),
                     M.low_confidence(F.col("probability")).alias("low")).orderBy("seq").collect()
    assert [r.low for r in rows] == [False, False, True, None, None]
    labels = df.select(M.decide_label(F.col("probability")).alias("a"),
                       M.decide_label(F.col("probability"), inclusive=False).alias("b")).collect()
    assert [(r.a, r.b) for r in labels] == [(0, 0), (1, 1), (1, 0), (None, None), (None, None)]


def test_ratio_alerts(spark):
    stats = M.prediction_stats(_preds(spark, [0.9] * 60))
    a = M.ratio_alerts(stats, reference_share=0.7, critical=0.2, warning=0.1).first()
    assert a.level == "critical" and a.value == 1.0 and a.threshold == 0.7
    assert M.ratio_alerts(M.prediction_stats(_preds(spark, [0.9] * 10))).count() == 0
    warn = M.ratio_alerts(M.prediction_stats(_preds(spark, [0.9] * 40 + [0.1] * 60)),
                          reference_share=0.5, critical=0.4, warning=0.05).first()
    assert warn.level == "warning"


def test_recent_alerts_limit_zero(spark):
    alerts = M.low_confidence_alerts(_preds(spark, [0.5] * 300))
    assert [r.position for r in M.recent_alerts(alerts, 2).orderBy("seq").collect()] == [1, 2]
    assert M.recent_alerts(alerts, 0).count() == 0


def test_running_totals_match_row_number(spark):
    from pyspark.sql import Window
    rows = [(k, i, float(i % 7)) for k in ("a", "b", None) for i in range(0, 300, 3 if k else 5)]
    df = spark.createDataFrame(rows, "k string, o long, v double").repartition(5)
    got = running_totals(df, ["k"], [F.col("o")], F.floor(F.col("o") / 37).cast("int"), {"s": F.col("v")})
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", F.row_number().over(w).alias("ordinal"), F.sum("v").over(w).alias("s"))
    assert sorted(got.select("k", "o", "ordinal", "s").collect(), key=repr) == sorted(want.collect(), key=repr)


def test_window_edges_and_status_classes(spark):
    edge = dt.datetime(2026, 3, 2, 10, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(edge,), (edge + dt.timedelta(microseconds=1),)], "ts timestamp")
    ends = [r.e for r in df.select(L.window_end(F.col("ts"), 300).alias("e")).collect()]
    assert ends[0] == edge.astimezone().replace(tzinfo=None) or ends[0].minute == 5
    assert (ends[1] - ends[0]).total_seconds() == 300
    # Made-up access lines, including a redirect and a line with no status.
    lines = spark.createDataFrame([
        (1, "deployment-spam-api-01", edge, 'INFO: 1.2.3.4:5 - "POST /predict HTTP/1.1" 200 OK'),
        (2, "deployment-spam-api-01", edge, 'INFO: 1.2.3.4:5 - "POST /predict HTTP/1.1" 307 Temporary Redirect'),
        (3, "deployment-sentiment-api-02", edge, 'INFO: 1.2.3.4:5 - "POST /predict HTTP/1.1" 500 Internal'),
        (4, "deployment-sentiment-api-02", edge, "POST /predict truncated")],
        "line_id long, container string, ts timestamp, line string")
    got = {(r.app, r.status_type): r.calls for r in L.http_status_counts(lines).collect()}
    assert got == {("spam-api", "ok"): 1, ("spam-api", "error"): 1, ("sentiment-api", "error"): 2}


def test_unwrap_container_logs(spark):
    # Made-up runtime records: one good, one truncated, one with a numeric log, one with a bad time.
    raw = spark.createDataFrame([
        (1, "/deployment-ui-1", '{"log": "a\\nb\\n", "stream": "stdout", "time": "2026-03-02T13:49:27.335768222Z"}'),
        (2, "/deployment-ui-1", '{"log": "abc'),
        (3, "/deployment-ui-1", '{"log": 5, "time": "2026-03-02T13:49:27Z"}'),
        (4, "/deployment-ui-1", '{"log": "x", "time": "yesterday"}')], "line_id long, container string, raw string")
    ok = L.read_container_logs(raw).collect()
    assert len(ok) == 1 and ok[0].line == "a\nb" and ok[0].container == "deployment-ui-1"
    assert ok[0].ts.microsecond == 335768
    assert sorted(r.line_id for r in L.quarantined_records(raw).collect()) == [2, 3, 4]


def test_production_run_limit_and_stale(spark):
    rows = [(f"{i:032x}", "1", "FINISHED", 1000 + i, {"stage": "eval"}) for i in range(1, 202)]
    rows[0] = (rows[0][0], "1", "FINISHED", 1001, {"stage": "eval", "Production_Flag": "no"})
    runs = spark.createDataFrame(rows, "run_id string, experiment_id string, status string, start_time long, "
                                       "tags map<string,string>")
    assert R.production_run(runs).count() == 0  # the only tagged run is the 201st newest
    rows.append(("f" * 32, "1", "FAILED", 5000, {"stage": "eval", "labels": "Production, v2"}))
    rows.append(("e" * 32, "1", "FINISHED", 4000, {"stage": "eval", "production": "false"}))
    runs = spark.createDataFrame(rows, runs.schema)
    prod = R.production_run(runs).first()
    assert prod.run_id == "f" * 32 and prod.start_time == 5000
    deps = spark.createDataFrame([(1, "h1", "m", "1", "eval", "x", 4000), (2, "h2", "m", "1", "eval", "y", 5000),
                                  (3, "h3", "m", "1", "eval", None, None), (4, "h4", "m", "9", "eval", "z", 1)],
                                 "deployment_id long, host string, model_name string, experiment_id string, "
                                 "stage string, run_id string, run_start_time_ms long")
    stale = sorted(r.deployment_id for r in R.stale_deployments(deps, R.production_run(runs)).collect())
    assert stale == [1, 3]
