"""Run-history jobs: production run per experiment, stale deployments, metrics, training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiwatch.operators import metrics
from lexiwatch.operators import runs as R
from lexiwatch.operators.monitor import scored
from lexiwatch.plans import sentiment
from lexiwatch.session import new_work_dir, stable_table_dir
from lexiwatch.sources.tables import read_table, table_path


def production_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.production_run(read_table(spark, data_dir, "runs"))


def stale_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale deployments; writes the production-run table and the stale list for the updaters."""
    work = new_work_dir(spark, "stale_deployments")
    R.production_run(read_table(spark, data_dir, "runs")).write.parquet(f"{work}/production_run")
    prod = spark.read.parquet(f"{work}/production_run")
    R.stale_deployments(read_table(spark, data_dir, "deployments"), prod).write.parquet(f"{work}/stale")
    return spark.read.parquet(f"{work}/stale")


def production_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    prod = R.production_run(read_table(spark, data_dir, "runs"))
    return R.production_model_metrics(prod, read_table(spark, data_dir, "run_metrics"))


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.training_history(read_table(spark, data_dir, "run_metrics"))


def served_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models that served predictions with each other and with their test metrics."""
    return R.served_model_report(scored(read_table(spark, data_dir, "predictions")),
                                 read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_metrics"))


# Start times (ms) under which the two evaluations stand in the history.
BASELINE_START = 1774828800000
CLASSIFIER_START = 1774828800001


def evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the baseline's and the classifier's evaluation, then list all evaluation runs so far.

    The records stay in one table per run history; a later call renews them.
    """
    history = stable_table_dir(spark, "evaluations", table_path(data_dir, "runs"))
    baseline = sentiment.majority_metrics(spark, data_dir).first()
    sentiment.record_evaluation(spark, history, "baseline", "eval", {"majority_label": baseline["majority_label"]},
                                baseline, experiment_id="1", start_time=BASELINE_START)
    job = sentiment.trained_sentiment(spark, data_dir)
    sentiment.record_evaluation(spark, history, "classifier", "eval", job.params,
                                metrics.with_binary_metrics(job.counts).first(), experiment_id="1",
                                start_time=CLASSIFIER_START)
    return R.evaluation_history(read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_metrics"),
                                spark.read.parquet(history))


def production_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.production_changes(read_table(spark, data_dir, "runs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the run-history jobs return.

PRODUCTION_RUN_SQL = """
WITH c AS (SELECT experiment_id, tags['stage'] AS stage, run_id, start_time, tags,
                  row_number() OVER (PARTITION BY experiment_id, tags['stage']
                                     ORDER BY start_time DESC, run_id DESC) AS rk
           FROM runs WHERE tags['stage'] IN ('eval', 'spam_eval')),
t AS (SELECT * FROM c WHERE rk <= 200 AND (
        len(list_filter(map_keys(tags), lambda k: contains(lower(k), 'production'))) > 0
        OR coalesce(contains(lower(tags['labels']), 'production'), false)))
SELECT experiment_id, stage, arg_min(run_id, rk) AS run_id, arg_min(start_time, rk) AS start_time
FROM t GROUP BY experiment_id, stage
"""

TRAINING_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_metrics WHERE key IN ('train_accuracy', 'train_loss')),
s AS (SELECT run_id, key, step, arg_max(value, struct_pack(t := timestamp, v := value)) AS value
      FROM d GROUP BY run_id, key, step),
a AS (SELECT run_id, count(*) AS epochs,
             arg_max(step, struct_pack(v := value, s := -step)) AS best_epoch,
             max(value) AS best_accuracy
      FROM s WHERE key = 'train_accuracy' GROUP BY run_id),
l AS (SELECT run_id, arg_max(value, step) AS final_loss FROM s WHERE key = 'train_loss' GROUP BY run_id)
SELECT run_id, epochs, best_epoch, best_accuracy, final_loss FROM a LEFT JOIN l USING (run_id)
"""
