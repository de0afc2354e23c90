"""Container log analytics: unwrap, parse monitoring events, windowed metrics, alert rules.

Windows follow range-query semantics: a window of length R ends at each
multiple of R since the Unix epoch and holds ts in (end - R, end]; a row on a
boundary belongs to the window ending there. The window end is computed
arithmetically on epoch microseconds, so windowing is a projection followed
by a grouped count with map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiwatch.functions import json_fields as J
from lexiwatch.functions.text import trim_whitespace
from lexiwatch.functions.timeparts import utc_day

MINUTE = 60
HOUR = 3600
# RFC 3339 date-time: full date, 'T' (or space), time, optional fraction, Z or offset.
RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"
INTEGRAL_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def unwrap_container_logs(raw: DataFrame) -> DataFrame:
    """Parse the runtime's JSON wrapper. Adds ``usable`` and ``reason`` to every record.

    Usable: a JSON object whose ``log`` and ``time`` are strings and ``time`` is
    an RFC 3339 timestamp (kept to microseconds, in UTC). The wrapper is parsed
    once into a column; every member is then read from that column.
    """
    parsed = raw.select("line_id", "container", J.parse_json(F.col("raw")).alias("__v"))
    v = F.col("__v")
    members = parsed.select(
        "line_id", "container", v.isNull().alias("__bad_json"), J.is_object(v).alias("__obj"),
        J.member(v, "log").alias("__log_v"), J.member(v, "time").alias("__time_v"),
        J.member(v, "stream").alias("__stream_v"))
    log_v, time_v, stream_v = F.col("__log_v"), F.col("__time_v"), F.col("__stream_v")
    typed = members.select(
        "line_id", "container", "__bad_json", "__obj",
        F.coalesce(J.is_string(log_v), F.lit(False)).alias("__log_ok"),
        F.when(J.is_string(time_v), J.as_string(time_v)).alias("__time"),
        F.when(J.is_string(log_v), J.as_string(log_v)).alias("__log"),
        F.when(J.is_string(stream_v), J.as_string(stream_v)).alias("stream"))
    time_s = F.col("__time")
    ts = F.when(time_s.rlike(RFC3339), F.try_to_timestamp(F.upper(time_s)))
    with_ts = typed.withColumn("ts", ts)
    reason = (F.when(F.col("__bad_json"), "malformed").when(~F.col("__obj"), "not_object")
              .when(~F.col("__log_ok"), "log_not_string")
              .when(time_s.isNull(), "time_not_string").when(F.col("ts").isNull(), "bad_time"))
    raw_line = F.col("__log")
    line = F.when(raw_line.endswith("\n"), F.expr("substring(__log, 1, length(__log) - 1)")).otherwise(raw_line)
    container = F.col("container")
    container = F.when(container.startswith("/"), F.expr("substring(container, 2)")).otherwise(container)
    return J.select_once(
        with_ts, "line_id", container.alias("container"), "stream", "ts", line.alias("line"),
        reason.isNull().alias("usable"), reason.alias("reason"))


def read_container_logs(raw: DataFrame) -> DataFrame:
    """Usable records as ``(line_id, container, stream, ts, line)``."""
    return unwrap_container_logs(raw).where("usable").select("line_id", "container", "stream", "ts", "line")


def quarantined_records(raw: DataFrame) -> DataFrame:
    return unwrap_container_logs(raw).where(~F.col("usable")).select("line_id", "container", "reason")


def _string_field(v: Column, name: str) -> Column:
    m = J.member(v, name)
    return F.when(J.is_string(m), J.as_string(m))


def _double_field(v: Column, name: str) -> Column:
    m = J.member(v, name)
    return F.when(J.is_number(m), J.as_double(m))


def parse_events(lines: DataFrame) -> DataFrame:
    """Add monitoring-event fields to log lines (all null for non-event lines).

    An event line has no line break, starts with '{', ends with '}', contains
    '"event"' and parses as a JSON object. Keeps ``line`` for line filters.
    The line is parsed once into a column, and each field reads that column.
    """
    line = F.col("line")
    candidate = (~line.contains("\n") & ~line.contains("\r") & line.startswith("{")
                 & line.endswith("}") & line.contains('"event"'))
    parsed = lines.select("line_id", "container", "ts", "line",
                          F.when(candidate, J.parse_json(line)).alias("__v"))
    is_event = F.coalesce(J.is_object(F.col("__v")), F.lit(False))
    flagged = parsed.select("line_id", "container", "ts", "line", is_event.alias("is_event"),
                            F.when(is_event, F.col("__v")).alias("__ev"))
    ev = F.col("__ev")
    ss = J.member(ev, "sample_size")
    detector = F.coalesce(_string_field(ev, "detector"), _string_field(ev, "detector_type"))
    return J.select_once(
        flagged, "line_id", "container", "ts", "line", "is_event",
        *[_string_field(ev, k).alias(k) for k in ("service", "event", "status", "level", "metric", "message")],
        detector.alias("detector"),
        F.when(J.json_type(ss).rlike(INTEGRAL_TYPE), F.variant_get(ss, "$", "bigint")).alias("sample_size"),
        *[_double_field(ev, k).alias(k) for k in ("p_value", "threshold", "value", "probability",
                                                  "avg_confidence")])


EVENT_COLUMNS = ("line_id", "container", "ts", "is_event", "service", "event", "status", "level",
                 "metric", "message", "detector", "sample_size", "p_value", "threshold", "value",
                 "probability")


def window_end(ts: Column, seconds: int) -> Column:
    """End of the (end - R, end] window holding ts, ends aligned to the epoch."""
    r = seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros((F.floor((us - F.lit(1)) / F.lit(r)) + F.lit(1)) * F.lit(r))


def container_service(container: Column) -> Column:
    """Service behind a container: the name without its leading 'deployment-'."""
    return F.when(container.startswith("deployment-"), F.substring(container, len("deployment-") + 1, 1 << 30)) \
        .otherwise(container)


def prediction_lines(events: DataFrame) -> Column:
    line = F.col("line")
    return line.contains("Predicted sentiment") | line.contains("Predicted spam")


def _metric_rows(events: DataFrame, specs) -> DataFrame:
    """One pass: each line yields a (metric, service, window_end, x) row per spec it matches.

    ``specs`` are (metric, condition, service, window seconds, value) tuples;
    the union of metrics is an array of conditional structs, so the events
    are parsed and scanned once however many metrics are counted.
    """
    rows = F.array(*[F.when(cond, F.struct(F.lit(name).alias("metric"), svc.alias("service"),
                                           window_end(F.col("ts"), secs).alias("window_end"),
                                           x.cast("double").alias("x")))
                     for name, cond, svc, secs, x in specs])
    return events.select(F.explode(F.array_compact(rows)).alias("r")).select("r.*")


def windowed_event_counts(events: DataFrame) -> DataFrame:
    """drift_detected per 5 min, predictions and low-confidence alerts per hour, per service."""
    ev, line, svc = F.col("event"), F.col("line"), F.col("service")
    one = F.lit(1)
    specs = [
        ("drift_detected", (ev == "drift_report") & (F.col("status") == "drift_detected"), svc, 5 * MINUTE, one),
        ("predictions", prediction_lines(events), container_service(F.col("container")), HOUR, one),
        ("low_confidence_alerts", (ev == "monitoring_alert") & line.contains("Low confidence"), svc, HOUR, one),
    ]
    return _metric_rows(events, specs).groupBy("metric", "service", "window_end").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"))


def windowed_event_rates(events: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    ev, status, svc = F.col("event"), F.col("status"), F.col("service")
    one = F.lit(1)
    specs = [
        ("predictions", prediction_lines(events), container_service(F.col("container")), seconds, one),
        ("drift_detected", (ev == "drift_report") & (status == "drift_detected"), svc, seconds, one),
        ("no_drift", (ev == "drift_report") & (status == "no_drift"), svc, seconds, one),
    ]
    return _metric_rows(events, specs).groupBy("metric", "service", "window_end").agg(
        (F.count(F.lit(1)) / F.lit(float(seconds))).alias("per_second"))


def windowed_averages(events: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    ev, svc = F.col("event"), F.col("service")
    specs = [
        ("probability", (ev == "prediction") & F.col("probability").isNotNull(), svc, seconds, F.col("probability")),
        ("avg_confidence", (ev == "prediction_stats") & F.col("avg_confidence").isNotNull(), svc, seconds,
         F.col("avg_confidence")),
    ]
    return _metric_rows(events, specs).groupBy("metric", "service", "window_end").agg(F.avg("x").alias("value"))


def predict_calls() -> tuple[Column, Column, Column]:
    """Whether a line logs a /predict call, its app, and its outcome: ok for 2xx, error otherwise (no match included)."""
    c, line = F.col("container"), F.col("line")
    klass = F.regexp_extract(line, r'HTTP/1\.1" ([245])\d\d', 1)
    return ((c.contains("spam-api") | c.contains("sentiment-api")) & line.contains("/predict"),
            F.when(c.contains("spam-api"), "spam-api").otherwise("sentiment-api"),
            F.when(klass == "2", "ok").otherwise("error"))


def http_status_counts(lines: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """/predict calls per app, outcome and minute."""
    called, app, status_type = predict_calls()
    return lines.where(called).groupBy(app.alias("app"), status_type.alias("status_type"),
                                       window_end(F.col("ts"), seconds).alias("window_end")).agg(
        F.count(F.lit(1)).cast("bigint").alias("calls"))


# Dashboard panels: trailing range in minutes, and what is shown of the lines in it.
PANELS = {
    "predictions_per_hour": (60, "count"), "low_confidence_alerts": (60, "count"),
    "predictions_per_second": (5, "rate"), "drift_per_second": (5, "rate"), "no_drift_per_second": (5, "rate"),
    "probability": (5, "mean"), "avg_confidence": (5, "mean"),
    "http_ok": (1, "count"), "http_error": (1, "count"),
}


def panel_rows(events: DataFrame) -> DataFrame:
    """``(panel, series, minute, x)`` for every panel in which a line counts; ``minute`` is the first whole one from its time."""
    ev, status, svc, one = F.col("event"), F.col("status"), F.col("service"), F.lit(1)
    api = container_service(F.col("container"))
    called, app, outcome = predict_calls()
    counted = {
        "predictions_per_hour": (prediction_lines(events), api, one),
        "low_confidence_alerts": ((ev == "monitoring_alert") & F.col("line").contains("Low confidence"), svc, one),
        "predictions_per_second": (prediction_lines(events), api, one),
        "drift_per_second": ((ev == "drift_report") & (status == "drift_detected"), svc, one),
        "no_drift_per_second": ((ev == "drift_report") & (status == "no_drift"), svc, one),
        "probability": ((ev == "prediction") & F.col("probability").isNotNull(), svc, F.col("probability")),
        "avg_confidence": ((ev == "prediction_stats") & F.col("avg_confidence").isNotNull(), svc, F.col("avg_confidence")),
        "http_ok": (called & (outcome == "ok"), app, one),
        "http_error": (called & (outcome == "error"), app, one),
    }
    specs = [(panel, cond, series, MINUTE, x) for panel, (cond, series, x) in counted.items()]
    return _metric_rows(events, specs).toDF("panel", "series", "minute", "x")


def panel_sums(rows: DataFrame) -> DataFrame:
    """``(panel, series, eval_time, n, total)``: the lines in the trailing range of every whole minute that has any.

    Lines are summed by minute first; a minute then adds to as many evaluation times as its panel's range has minutes.
    """
    ranges = F.create_map(*[F.lit(v) for panel, (minutes, _) in PANELS.items() for v in (panel, minutes)])
    by_minute = rows.groupBy("panel", "series", "minute").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("total"))
    later = F.explode(F.sequence(F.lit(0), ranges[F.col("panel")] - 1))
    return by_minute.select("panel", "series", "minute", "n", "total", later.alias("later")).groupBy(
        "panel", "series", F.timestamp_micros(F.unix_micros("minute") + F.col("later").cast("bigint") * F.lit(60_000_000)).alias("eval_time")).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))


def panel_value(n: Column, total: Column) -> Column:
    """What a panel shows for ``n`` lines whose numbers add up to ``total``."""
    shown = {"count": n.cast("double"), "rate": n / F.lit(300.0), "mean": total / n}
    value = F.lit(None).cast("double")
    for kind, v in shown.items():
        value = F.when(F.col("panel").isin(*[p for p, (_, k) in PANELS.items() if k == kind]), v).otherwise(value)
    return value


# Model updaters and the models they keep current.
UPDATERS = {"sentiment": "deployment-sentiment-model-updater-1",
            "spam": "deployment-spam-model-updater-1"}


def updater_activity(lines: DataFrame, seconds: int = MINUTE) -> DataFrame:
    c, line = F.col("container"), F.col("line")
    model = F.when(c == UPDATERS["sentiment"], "sentiment").when(c == UPDATERS["spam"], "spam")
    sel = lines.where(c.isin(*UPDATERS.values())).withColumn("model", model)
    up = line.contains(F.concat(F.lit("Local "), F.col("model"), F.lit("_model is up to date")))
    rel = line.contains(F.concat(F.col("model"), F.lit("-api reloaded successfully")))
    return sel.groupBy("model", window_end(F.col("ts"), seconds).alias("window_end")).agg(
        F.count_if(up).cast("bigint").alias("up_to_date"),
        F.count_if(rel).cast("bigint").alias("reloaded")).where(
        (F.col("up_to_date") > 0) | (F.col("reloaded") > 0))


def session_starts(lines: DataFrame, seconds: int = MINUTE) -> DataFrame:
    sel = lines.where(F.col("container").contains("ui") & F.col("line").contains("New user session started"))
    return sel.groupBy(window_end(F.col("ts"), seconds).alias("window_end")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions")).select(
        F.lit("ui").alias("app"), "window_end", "sessions")


ERROR_MARK = " | ERROR | "


def error_summary(raw: DataFrame) -> DataFrame:
    """Logged errors per container, UTC day, message and exception type (null without a traceback).

    A record delivered again counts once. Only records that may hold an error are compared and
    parsed: the mark stands in them as it is, or with characters escaped by their code.
    """
    may_hold = F.col("raw").contains(ERROR_MARK) | F.col("raw").contains("\\u")
    parts = F.split("line", "\n")
    errors = read_container_logs(raw.where(may_hold).dropDuplicates(["container", "raw"])).withColumn(
        "parts", parts).where(F.col("parts")[0].contains(ERROR_MARK))
    told = F.filter("parts", lambda p: trim_whitespace(p) != "")
    traced = F.exists(F.slice("parts", 2, F.greatest(F.size("parts"), F.lit(1))), lambda p: p.startswith("Traceback"))
    return errors.select(
        "container", "ts", utc_day(F.col("ts")).alias("day"),
        trim_whitespace(F.split(F.col("parts")[0], r" \| ERROR \| ", 2)[1]).alias("message"),
        F.when(traced, trim_whitespace(F.substring_index(F.element_at(told, -1), ":", 1))).alias("exception")
    ).groupBy("container", "day", "message", "exception").agg(
        F.count(F.lit(1)).alias("errors"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def latest_status(counts: DataFrame, metric: str = "drift_detected", green_below: int = 1,
                  red_from: int = 10) -> DataFrame:
    """Latest non-empty window of a metric per service, banded green / yellow / red."""
    latest = counts.where(F.col("metric") == metric).groupBy("service").agg(
        F.max_by(F.struct("window_end", "events"), "window_end").alias("r"))
    v = F.col("r.events")
    band = F.when(v < green_below, "green").when(v < red_from, "yellow").otherwise("red")
    return latest.select("service", F.col("r.window_end").alias("window_end"),
                         v.cast("bigint").alias("value"), band.alias("band"))


def search_events(events: DataFrame, event: str, service_contains: str, line_contains: str,
                  limit: int = 100) -> DataFrame:
    """Newest matching events first; ``rank`` from 1; at most ``limit`` rows."""
    sel = events.where((F.col("event") == event) & F.col("service").contains(service_contains)
                       & F.col("line").contains(line_contains))
    top = sel.orderBy(F.desc("ts"), F.desc("line_id")).limit(limit)
    w = Window.orderBy(F.desc("ts"), F.desc("line_id"))
    # ``top`` holds at most ``limit`` rows, so numbering them in one partition is bounded.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line_id", "ts", "service",
                      "level", "message", "value")


@dataclass(frozen=True)
class AlertRule:
    """Fires at evaluation time t when the count of matching rows in (t - range, t] exceeds threshold."""

    name: str
    range_minutes: int
    threshold: int


def rule_matches(events: DataFrame) -> DataFrame:
    """``(rule, ts)`` for every row counted by a shipped or declared alert rule."""
    c, line, ev = F.col("container"), F.col("line"), F.col("event")
    drift = (ev == "drift_report") & (F.col("status") == "drift_detected")
    specs = [
        ("spam_reload", (c == UPDATERS["spam"]) & line.contains("spam-api reloaded successfully")),
        ("sentiment_reload", (c == UPDATERS["sentiment"]) & line.contains("sentiment-api reloaded successfully")),
        ("drift_any", drift),
        ("low_confidence_any", (ev == "monitoring_alert") & line.contains("Low confidence")),
        ("drift_burst", drift),
    ]
    rule = F.array(*[F.when(cond, F.lit(name)) for name, cond in specs])
    return events.select(F.explode(F.array_compact(rule)).alias("rule"), "ts")


# Log alert rules: name, range in minutes, fires when the count exceeds the threshold.
ALERT_RULES = (
    AlertRule("spam_reload", 1, 0),
    AlertRule("sentiment_reload", 1, 0),
    AlertRule("drift_any", 5, 0),
    AlertRule("low_confidence_any", 5, 0),
    AlertRule("drift_burst", 10, 3),
)


def rules_table(spark, rules=ALERT_RULES) -> DataFrame:
    return spark.createDataFrame([(r.name, r.range_minutes, r.threshold) for r in rules],
                                 "rule string, range_minutes int, threshold int")


def rule_counts(matches: DataFrame, rules: DataFrame, start, end) -> DataFrame:
    """``(rule, threshold, eval_time, value)``: lines counted at every whole minute in [start, end] that has any.

    Matching rows are counted per minute (window end), then each minute's count
    is added to the R evaluation times whose range covers it: a bounded
    fan-out of R rows per (rule, minute).
    """
    per_minute = matches.groupBy("rule", window_end(F.col("ts"), MINUTE).alias("m")).agg(
        F.count(F.lit(1)).alias("n"))
    spread = per_minute.join(F.broadcast(rules), "rule").select(
        "rule", "threshold", "n",
        F.explode(F.sequence(F.lit(0), F.col("range_minutes") - 1)).alias("k"), "m").select(
        "rule", "threshold", "n",
        F.timestamp_micros(F.unix_micros("m") + F.col("k") * F.lit(60_000_000)).alias("eval_time"))
    return spread.where((F.col("eval_time") >= F.lit(start)) & (F.col("eval_time") <= F.lit(end))) \
        .groupBy("rule", "threshold", "eval_time").agg(F.sum("n").cast("bigint").alias("value"))


def alert_rule_states(matches: DataFrame, rules: DataFrame, start, end) -> DataFrame:
    """Rule firings at every whole minute t in [start, end]."""
    return rule_counts(matches, rules, start, end).where(F.col("value") > F.col("threshold")).select(
        "rule", "eval_time", "value")


def alert_rule_history(matches: DataFrame, rules: DataFrame, start, end) -> DataFrame:
    """The longest stretches of evaluation times in which a rule was in one state.

    States are Firing, Normal, and NoData where no line counts. The grid of evaluation times
    depends on the period and the rules, not on the number of log lines.
    """
    grid = rules.select("rule", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 minute"))).alias("eval_time"))
    value = F.col("value")
    states = grid.join(rule_counts(matches, rules, start, end), ["rule", "eval_time"], "left").withColumn(
        "state", F.when(value.isNull(), "NoData").when(value > F.col("threshold"), "Firing").otherwise("Normal"))
    in_order = Window.partitionBy("rule").orderBy("eval_time")
    changed = (~F.col("state").eqNullSafe(F.lag("state").over(in_order))).cast("int")
    return (states.withColumn("changed", changed).withColumn("stretch", F.sum("changed").over(in_order))
            .groupBy("rule", "stretch", "state").agg(
                F.min("eval_time").alias("from_time"), F.max("eval_time").alias("to_time"),
                F.count(F.lit(1)).alias("evaluations"), F.coalesce(F.max("value"), F.lit(0)).alias("peak")).drop("stretch"))
