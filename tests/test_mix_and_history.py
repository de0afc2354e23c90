"""Shifts of categorical columns and the history of alert rules, against values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F
from lexiwatch.operators import logs as L
from lexiwatch.plans import logs, serving


def test_request_mix_counts_every_request(spark, sf001):
    got = serving.request_mix_drift(spark, sf001).collect()
    assert {r.feature for r in got} == {"http_status", "outcome", "label"} and len({(r.service, r.feature) for r in got}) == len(got)
    assert all(r.share_after >= r.share_before and 0 <= r.p_value <= 1 for r in got)


def test_rule_history_by_hand(spark):
    start = dt.datetime(2026, 3, 2, 0, 1)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    rules = spark.createDataFrame([("one", 1, 0), ("burst", 3, 1), ("never", 5, 0)], "rule string, range_minutes int, threshold int")
    lines = [("one", at(2)), ("one", at(3)), ("burst", at(4)), ("burst", at(5)), ("burst", at(-9))]
    got = L.alert_rule_history(spark.createDataFrame(lines, "rule string, ts timestamp"), rules, at(0), at(9))
    found = sorted((r.rule, r.state, (r.from_time - start).seconds // 60, (r.to_time - start).seconds // 60, r.evaluations, r.peak)
                   for r in got.collect())
    assert found == sorted([
        ("one", "NoData", 0, 1, 2, 0), ("one", "Firing", 2, 3, 2, 1), ("one", "NoData", 4, 9, 6, 0),
        ("burst", "NoData", 0, 3, 4, 0), ("burst", "Normal", 4, 4, 1, 1), ("burst", "Firing", 5, 6, 2, 2),
        ("burst", "Normal", 7, 7, 1, 1), ("burst", "NoData", 8, 9, 2, 0), ("never", "NoData", 0, 9, 10, 0)])


def test_history_covers_the_firings(spark, sf001):
    history = logs.alert_rule_history(spark, sf001).cache()
    firing = logs.alert_rule_states(spark, sf001)
    assert history.groupBy("rule").agg(F.sum("evaluations").alias("n")).select("n").distinct().collect() == [(28 * 24 * 60,)]
    assert history.where("state = 'Firing'").agg(F.sum("evaluations")).first()[0] == firing.count()
