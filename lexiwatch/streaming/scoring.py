"""Streaming scoring of requests with the review and the message classifier."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.operators import requests as R
from lexiwatch.plans.sentiment import score_with_stored_model, trained_sentiment
from lexiwatch.plans.serving import SENTIMENT_PREFIX, SPAM_PREFIX, prediction_events
from lexiwatch.plans.spam_model import score_messages, trained_spam_model
from lexiwatch.session import new_work_dir, path_exists
from lexiwatch.sources import model_store
from lexiwatch.streaming.common import batch_writer, read_batches, run_until_caught_up, table_stream

RESULT_COLUMNS = ("request_id", "service", "valid", "reason", "probability", "label")


def unanswered(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """One row per request of the batch that no earlier batch has answered.

    A retry repeats the whole row, so only results of the batch's own time range are read.
    """
    spark, new = batch.sparkSession, R.distinct_requests(batch)
    if batch_id == 0 or not path_exists(spark, f"{out_dir}/results"):
        return new
    span = batch.agg(F.min("received_at").alias("low"), F.max("received_at").alias("high")).first()
    earlier = read_batches(spark, out_dir, "results").where(
        (F.col("batch_id") < batch_id) & F.col("received_at").between(span.low, span.high))
    return new.join(earlier.select("request_id"), "request_id", "left_anti")


def events(results: DataFrame) -> DataFrame:
    """A prediction event per scored request."""
    scored = results.where("valid").select(F.col("request_id").alias("seq"), "service",
                                           F.col("received_at").alias("ts"), "probability")
    return prediction_events(scored).select(F.col("seq").alias("request_id"), "line")


def rejects(results: DataFrame) -> DataFrame:
    return results.where(~F.col("valid")).select("request_id", "service", "received_at", "reason")


def score_batch(score: Callable[[DataFrame], DataFrame], out_dir: str):
    """Per micro-batch: validate bodies, score valid texts, emit events and rejects.

    ``score`` takes the parsed requests and returns them with columns added, which are null for rejected
    ones. It may read them several times, so they are written first.
    """

    def fn(batch: DataFrame, batch_id: int) -> dict:
        def answered() -> DataFrame:
            return batch.sparkSession.read.parquet(f"{out_dir}/results/batch_id={batch_id}")

        return {"parsed": R.parse_requests(unanswered(batch, batch_id, out_dir), keep=("received_at",)), "results": score,
                "events": lambda _: events(answered()), "rejected": lambda _: rejects(answered())}

    return fn


def start_scoring(requests_stream: DataFrame, prefix: str, score, work: str) -> DataFrame:
    """Score the services named ``prefix``... until the stream is caught up; returns all results so far.

    Late requests are scored like any other.
    """
    s = requests_stream.where(F.col("service").startswith(prefix))
    run_until_caught_up(s.writeStream.foreachBatch(batch_writer(f"{work}/out", score_batch(score, f"{work}/out"))),
                        f"{work}/checkpoint")
    return read_batches(requests_stream.sparkSession, f"{work}/out", "results").dropDuplicates(["request_id"])


def stream_score_requests(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Score the request table as a stream with the review classifier; one row per distinct request.

    A call with the ``work_dir`` of an earlier one resumes where that stopped.
    """
    job = trained_sentiment(spark, data_dir)
    model_path = f"{new_work_dir(spark, 'stream_score_model')}/model"
    version = job.save_model(model_path)
    stored = model_store.load_linear_model(spark, model_path)

    def score(parsed: DataFrame) -> DataFrame:
        columns = ("service", "valid", "reason", "received_at")
        label = (F.col("probability") >= F.lit(stored.threshold)).cast("int")
        added = {"probability": F.col("probability"), "label": label,
                 "sentiment": F.when(label == 1, "positive").otherwise("negative"),
                 "model_version": F.lit(f"{model_path}#{version}")}
        return score_with_stored_model(stored, parsed, "request_id", "text", columns).select(
            "request_id", *columns, *[F.when(F.col("valid"), c).alias(name) for name, c in added.items()])

    stream = table_stream(spark, data_dir, "requests", max_files_per_trigger, path=source)
    return start_scoring(stream, SENTIMENT_PREFIX, score, work_dir or new_work_dir(spark, "stream_score")).select(
        *RESULT_COLUMNS, "sentiment")


def stream_score_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                          source: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Score the requests of the spam services as a stream with the message classifier."""
    model = trained_spam_model(spark, data_dir).model

    def score(parsed: DataFrame) -> DataFrame:
        return parsed.drop("text").join(score_messages(model, parsed.where("valid")).drop("service"), "request_id", "left")

    stream = table_stream(spark, data_dir, "requests", max_files_per_trigger, path=source)
    return start_scoring(stream, SPAM_PREFIX, score, work_dir or new_work_dir(spark, "stream_score_messages")).select(
        *RESULT_COLUMNS, "prediction")
