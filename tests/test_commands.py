"""Commands on running monitors. Predictions, runs, commands and texts are made up for the test."""

import json
import tempfile

from pyspark.sql import functions as F
from lexiwatch.functions.text import CleaningConfig
from lexiwatch.sources.model_store import StoredLinearModel
from lexiwatch.streaming.commands import obey_commands
from lexiwatch.streaming.common import table_stream

COMMANDS = [("busy", 1200, "clear_alerts"), ("busy", 3001, "reset"), ("busy", 3500, "rebuild"), ("busy", 3500.5, "clear_alerts"),
            ("busy", 7000, "reset"), ("busy", 7001, "clear_alerts"), ("busy", 20000, "rebuild"), ("busy", 30000, "clear_alerts"),
            ("idle", 500, "rebuild"), ("idle", 9000, "clear_alerts")]
RUNS = {"early": (1000, 0.5), "late": (10000, -0.5)}  # in production from, bias


def _expected(predictions):
    """Every command's findings, counted one by one."""
    out = {}
    for service, at, command in COMMANDS:
        own = sorted(c for c in COMMANDS if c[0] == service)
        ends = [t for _, t, kind in own if kind != "clear_alerts"]
        start, end = max([t for t in ends if t < at], default=-1), min([t for t in ends if t >= at], default=10**9)
        period = sorted(p for p in predictions if p[1] == service and start < p[2] <= end)
        before = max([t for _, t, _ in own if t < at], default=-1)
        alerts = [p for i, p in enumerate(period, 1) if i % 100 == 0 and abs(p[3] - 0.5) * 2 < 0.6 and before < p[2] <= at]
        rebuilt = max([t for _, t, kind in own if kind == "rebuild" and t <= at], default=-1)
        run = max([(since, name) for name, (since, _) in RUNS.items() if since <= rebuilt], default=(0, None))[1]
        share = None if run is None else 0.75 if run == "early" else 0.5
        out[service, at] = (command, sum(p[2] <= at for p in period), len(alerts), run, share)
    return out


def test_commands_find_the_same_in_any_order_of_arrival(spark):
    # scores come out of time order, some at the very second of a command; a third service has no commands
    predictions = [(i, "other" if i % 11 == 0 else "busy", (i * 7 % 4000) * 2 + (i > 3900) * 20000, (i * 37 % 101) / 100)
                   for i in range(4000)]
    data = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(name, "1", since * 1000, {"stage": "eval", "production": "1"}) for name, (since, _) in RUNS.items()],
                          "run_id string, experiment_id string, start_time bigint, tags map<string,string>").write.parquet(f"{data}/runs.parquet")
    scores = spark.createDataFrame(predictions, "seq bigint, service string, at int, probability double").withColumn(
        "ts", F.timestamp_seconds("at")).drop("at")
    given = spark.createDataFrame([(s, float(t), c) for s, t, c in COMMANDS], "service string, at double, command string").withColumn(
        "ts", F.timestamp_seconds("at"))
    texts = spark.createDataFrame([(1, "good"), (2, "good"), (3, "bad"), (4, "unheard")], "review_id int, text string")

    def load(run):  # "unheard" scores the bias alone
        return StoredLinearModel(
            spark.createDataFrame([("bad", 0, 1, 1.0), ("good", 1, 1, 1.0)], "term string, term_id int, doc_freq long, idf double"),
            spark.createDataFrame([(0, -2.0), (1, 2.0)], "term_id int, coef double"), RUNS[run][1], 0.5, CleaningConfig(), (1, 1), 2, 1)

    want = _expected(predictions)
    assert sum(w[2] for w in want.values()) > 5
    for order in (1, -1):
        p, c, work = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
        for step, part in enumerate([0, 1, 2][::order]):  # a command comes twice
            scores.where(F.col("seq") % 3 == part).coalesce(1).write.parquet(f"{p}/part={step}")
            given.where((F.floor("at") % 3 == part) | (F.col("at") == 7000)).drop("at").coalesce(1).write.parquet(f"{c}/part={step}")
        log = obey_commands(spark, data, table_stream(spark, data, "commands", 1, path=c), load, texts, 1, p, work)
        got = {(r.service, r.at): (r.command, r.predictions, r.alerts, r.run_id, r.reference_share)
               for r in log.withColumn("at", F.unix_micros("command_time") / 1e6).collect()}
        assert got == want and log.count() == len(COMMANDS)
    events = [json.loads(r.line) for r in spark.read.parquet(f"{work}/settled/events").collect()]
    assert len(events) == len(COMMANDS) and {e["event"] for e in events} == {"monitor_command"}
