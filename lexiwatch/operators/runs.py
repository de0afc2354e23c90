"""Experiment-run history: production run selection, stale deployments, training history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiwatch.operators.monitor import POSITIVE_THRESHOLD, confidence, low_confidence

EVAL_STAGES = ("eval", "spam_eval")
CANDIDATE_LIMIT = 200


def is_production_tagged(tags: Column) -> Column:
    """Key 'production' (any value), a 'labels' value mentioning production, or any
    key containing 'production' in any case."""
    keys = F.map_keys(tags)
    by_key = F.exists(keys, lambda k: F.lower(k).contains("production"))
    by_label = F.coalesce(F.lower(F.element_at(tags, F.lit("labels"))).contains("production"), F.lit(False))
    return F.coalesce(by_key, F.lit(False)) | by_label


def eval_candidates(runs: DataFrame, stages=EVAL_STAGES) -> DataFrame:
    stage = F.try_element_at(F.col("tags"), F.lit("stage"))
    return runs.withColumn("stage", stage).where(F.col("stage").isin(*stages))


def production_run(runs: DataFrame, limit: int = CANDIDATE_LIMIT, stages=EVAL_STAGES) -> DataFrame:
    """Per experiment and stage: the newest production-tagged run among the newest ``limit``.

    The limit applies before the tag test. Ties on start time go to the larger run id.
    """
    cand = eval_candidates(runs, stages)
    w = Window.partitionBy("experiment_id", "stage").orderBy(F.desc("start_time"), F.desc("run_id"))
    recent = cand.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= limit)
    tagged = recent.where(is_production_tagged(F.col("tags")))
    return tagged.groupBy("experiment_id", "stage").agg(
        F.min_by(F.struct("run_id", "start_time"), "__rank").alias("r")).select(
        "experiment_id", "stage", F.col("r.run_id").alias("run_id"),
        F.col("r.start_time").cast("bigint").alias("start_time"))


def stale_deployments(deployments: DataFrame, production: DataFrame) -> DataFrame:
    """Deployments whose recorded start time is missing or differs from the production run's."""
    target = production.select("experiment_id", "stage", F.col("run_id").alias("target_run_id"),
                               F.col("start_time").alias("target_start_time"))
    joined = deployments.join(target, ["experiment_id", "stage"], "inner")
    stale = F.col("run_start_time_ms").isNull() | (F.col("run_start_time_ms") != F.col("target_start_time"))
    return joined.where(stale).select(
        "deployment_id", "host", "model_name", F.col("run_id").alias("current_run_id"),
        "target_run_id", F.col("target_start_time").cast("bigint"))


def latest_metric_values(run_metrics: DataFrame, keys) -> DataFrame:
    """``(run_id, key, value)``: latest timestamp wins, then the largest step, then the largest value."""
    sel = run_metrics.where(F.col("key").isin(*keys))
    return sel.groupBy("run_id", "key").agg(
        F.max_by("value", F.struct("timestamp", "step", "value")).alias("value"))


EVAL_METRICS = ("accuracy", "precision", "recall", "f1")


def wide_metrics(run_metrics: DataFrame, names=EVAL_METRICS) -> DataFrame:
    """``(run_id, *names)``: a run's logged metrics, null where never logged."""
    vals = latest_metric_values(run_metrics, names)
    return vals.groupBy("run_id").pivot("key", list(names)).agg(F.first("value")).select(
        "run_id", *[F.col(n).cast("double").alias(n) for n in names])


def production_model_metrics(production: DataFrame, run_metrics: DataFrame, names=EVAL_METRICS) -> DataFrame:
    return production.join(wide_metrics(run_metrics, names), "run_id", "left").select(
        "experiment_id", "stage", "run_id", *names)


def evaluation_history(runs: DataFrame, run_metrics: DataFrame, records: DataFrame) -> DataFrame:
    """All evaluation runs with their metrics: those of ``runs``, then the recorded ones.

    A run id recorded several times counts once, by its newest record; one that ``runs``
    holds already stays as it is there.
    """
    columns = ["run_id", "experiment_id", "stage", "start_time", *EVAL_METRICS]
    logged = eval_candidates(runs).join(wide_metrics(run_metrics), "run_id", "left").select(*columns)
    newest = records.join(runs.select("run_id"), "run_id", "left_anti").groupBy("run_id").agg(
        F.max_by(F.struct("experiment_id", "stage", "start_time", "metrics"), "logged_at").alias("r"))
    return logged.unionByName(newest.select("run_id", "r.*").select(
        *columns[:4], *[F.try_element_at("metrics", F.lit(n)).alias(n) for n in EVAL_METRICS]))


def served_model_report(scored: DataFrame, runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Traffic, positive share and confidence per model that served, beside its logged test metrics."""
    p = F.col("probability")
    served = scored.groupBy("model_run_id").agg(
        F.count(F.lit(1)).alias("predictions"), F.countDistinct("service").alias("services"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg((p >= POSITIVE_THRESHOLD).cast("double")).alias("positive_share"),
        F.avg(confidence(p)).alias("avg_confidence"),
        F.avg(low_confidence(p).cast("double")).alias("low_confidence_share"))
    known = runs.select("run_id", "experiment_id", F.try_element_at("tags", F.lit("stage")).alias("stage")).join(
        wide_metrics(run_metrics, ("accuracy", "f1")), "run_id", "left")
    current = production_run(runs).select("run_id", F.lit(True).alias("current")).distinct()
    return served.join(known.join(current, "run_id", "left"), F.col("model_run_id") == F.col("run_id"), "left").select(
        *served.columns, "experiment_id", "stage", "accuracy", "f1",
        F.coalesce("current", F.lit(False)).alias("in_production"))


def training_history(run_metrics: DataFrame) -> DataFrame:
    """Epochs, best epoch by train accuracy (earliest on ties) and final loss per run."""
    per_step = run_metrics.where(F.col("key").isin("train_accuracy", "train_loss")).dropDuplicates() \
        .groupBy("run_id", "key", "step").agg(
            F.max_by("value", F.struct("timestamp", F.col("value"))).alias("value"))
    acc = per_step.where(F.col("key") == "train_accuracy").groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("epochs"),
        F.max_by(F.struct("step", "value"), F.struct(F.col("value"), -F.col("step"))).alias("best"))
    loss = per_step.where(F.col("key") == "train_loss").groupBy("run_id").agg(
        F.max_by("value", "step").alias("final_loss"))
    return acc.join(loss, "run_id", "left").select(
        "run_id", "epochs", F.col("best.step").cast("bigint").alias("best_epoch"),
        F.col("best.value").alias("best_accuracy"), "final_loss")


def production_changes(runs: DataFrame, limit: int = CANDIDATE_LIMIT, stages=EVAL_STAGES) -> DataFrame:
    """Each time an experiment's production answer changes as runs arrive.

    answer(t) is ``production_run`` over the runs with start_time <= t. With
    candidates numbered in arrival order (start time, then run id), answer(t)
    is the newest tagged candidate so far, provided fewer than ``limit``
    candidates arrived after it; otherwise there is none. So a running count
    and a running maximum over the distinct start times give every answer
    without replaying the selection per t. The run history is small per
    experiment, so the per-(experiment, stage) windows are cheap.
    """
    keys = ["experiment_id", "stage"]
    cand = eval_candidates(runs, stages)
    arrival = Window.partitionBy(*keys).orderBy("start_time", "run_id")
    ranked = cand.select(*keys, "run_id", "start_time", F.row_number().over(arrival).alias("pos"),
                         is_production_tagged(F.col("tags")).alias("tagged"))
    per_t = ranked.groupBy(*keys, "start_time").agg(
        F.count(F.lit(1)).alias("cnt"), F.max(F.when(F.col("tagged"), F.col("pos"))).alias("tag_pos"))
    upto = Window.partitionBy(*keys).orderBy("start_time").rowsBetween(Window.unboundedPreceding, 0)
    state = per_t.select(*keys, "start_time", F.sum("cnt").over(upto).alias("n"),
                         F.max("tag_pos").over(upto).alias("last_tag"))
    live = F.col("last_tag").isNotNull() & ((F.col("n") - F.col("last_tag")) < limit)
    state = state.withColumn("answer_pos", F.when(live, F.col("last_tag")))
    named = state.join(ranked.select(*keys, F.col("pos").alias("answer_pos"), "run_id"),
                       [*keys, "answer_pos"], "left")
    prev = F.lag("run_id").over(Window.partitionBy(*keys).orderBy("start_time"))
    changes = named.withColumn("prev", prev).where(
        F.col("run_id").isNotNull() & (F.col("prev").isNull() | (F.col("prev") != F.col("run_id"))))
    return changes.select("experiment_id", "stage", F.col("start_time").cast("bigint").alias("from_time"),
                          "run_id")
