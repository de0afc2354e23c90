"""Spam sequence model: distributed training, evaluation, history, storage and scoring."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.operators import lstm, metrics
from lexiwatch.operators import requests as R
from lexiwatch.operators import sequence_model as S
from lexiwatch.plans.sentiment import _source_signature
from lexiwatch.plans.serving import SPAM_PREFIX
from lexiwatch.plans.spam import SpamJob
from lexiwatch.session import new_work_dir
from lexiwatch.sources.model_store import SequenceModel, load_sequence_model, save_sequence_model
from lexiwatch.sources.tables import read_table, table_path


class SpamModelJob:
    """Train the sequence classifier on the prepared message sequences."""

    def __init__(self, spark: SparkSession, data_dir: str, epochs: int = 5, embed_dim: int = 64, hidden: int = 64,
                 dropout: float = 0.0, batch_size: int = 32, lr: float = 1e-3, seed: int = 42,
                 threshold: float = 0.5):
        self.spark = spark
        self.prep = SpamJob(spark, data_dir)
        self.epochs, self.embed_dim, self.hidden = epochs, embed_dim, hidden
        self.dropout, self.batch_size, self.lr, self.seed = dropout, batch_size, lr, seed
        self.threshold = threshold

    @cached_property
    def trained(self) -> tuple[SequenceModel, list]:
        """The model, and per epoch its number, row count, mean loss and accuracy."""
        work = new_work_dir(self.spark, "spam_model")
        seqs = self.prep.sequences.where(F.col("split") == "train").select("msg_id", "input_ids", "label")
        rows = S.sharded(seqs, "msg_id", seqs.count())
        S.met_tokens(rows).write.parquet(f"{work}/tokens")
        met = self.spark.read.parquet(f"{work}/tokens")
        start = S.flat_network(lstm.init_network(self.embed_dim, self.hidden, self.seed))
        network = np.concatenate([start, np.zeros(2 * len(start) + 1)])
        S.initial_embedding(self.prep.vocabulary, self.embed_dim, self.seed).write.parquet(f"{work}/start")
        embedding, history = self.spark.read.parquet(f"{work}/start"), []
        for epoch in range(self.epochs):
            embedding, network, figures = S.train_epoch(
                rows, embedding, network, f"{work}/epoch={epoch}", met, embed_dim=self.embed_dim,
                hidden=self.hidden, batch_size=self.batch_size, lr=self.lr, dropout=self.dropout, seed=self.seed + epoch)
            history.append((epoch, *figures))
        model = SequenceModel(
            self.prep.vocabulary,
            embedding.select("token_id", F.slice("vector", 1, self.embed_dim).alias("vector")),
            S.shaped_network(network, self.embed_dim, self.hidden), self.prep.cleaning, self.prep.max_len,
            self.threshold)
        return model, history

    @property
    def model(self) -> SequenceModel:
        return self.trained[0]

    def history_frame(self) -> DataFrame:
        hist = self.spark.createDataFrame(self.trained[1], "epoch int, rows long, loss double, accuracy double")
        best = max(self.trained[1], key=lambda r: (r[3], -r[0]))[0]
        return hist.withColumn("is_best", F.col("epoch") == F.lit(best))

    @cached_property
    def test_scores(self) -> DataFrame:
        """``(msg_id, label, probability)`` of the test messages."""
        test = self.prep.sequences.where(F.col("split") == "test")
        scores = S.score_sequences(test, "msg_id", test.count(), self.model.embedding, self.model.network)
        path = new_work_dir(self.spark, "spam_test_scores")
        test.select("msg_id", F.col("label").cast("int").alias("label")).join(scores, "msg_id").write.parquet(path)
        return self.spark.read.parquet(path)


_TRAINED: dict = {}


def trained_spam_model(spark: SparkSession, data_dir: str) -> SpamModelJob:
    """The default model for ``data_dir``, trained once per application while the table is unchanged."""
    key = (spark.sparkContext.applicationId, _source_signature(spark, table_path(data_dir, "spam_messages")))
    if key not in _TRAINED:
        _TRAINED[key] = SpamModelJob(spark, data_dir)
    return _TRAINED[key]


def spam_lstm_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train split, evaluate on test (spam when p > 0.5)."""
    job = trained_spam_model(spark, data_dir)
    scored = job.test_scores.withColumn("prediction", (F.col("probability") > job.threshold).cast("int"))
    m = metrics.binary_metrics(scored)
    return m.select(F.lit(job.trained[1][-1][1]).cast("bigint").alias("n_train"),
                    (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("n_test"),
                    F.lit(job.epochs).alias("epochs"),
                    F.lit(job.prep.vocabulary.count()).cast("bigint").alias("vocab_size"),
                    "accuracy", "precision", "recall", "f1",
                    *[F.col(k).cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")])


def spam_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted loss and accuracy per epoch, and the best epoch (earliest highest accuracy)."""
    return trained_spam_model(spark, data_dir).history_frame()


def score_messages(model: SequenceModel, valid: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """probability, label (p >= threshold) and class name of valid requests."""
    scores = model.score_texts(valid, "request_id", "text")
    label = (F.col("probability") >= model.threshold).cast("int")
    return valid.select("request_id", "service", *keep).join(scores, "request_id").select(
        "request_id", "service", *keep, "probability", label.alias("label"),
        F.when(label == 1, "spam").otherwise("not_spam").alias("prediction"))


def spam_lstm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request of the spam services with the sequence model."""
    reqs = read_table(spark, data_dir, "requests").where(F.col("service").startswith(SPAM_PREFIX))
    return score_messages(trained_spam_model(spark, data_dir).model, R.parse_requests(reqs).where("valid"))


def spam_model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test messages before saving the model and, from their raw text, after reloading it."""
    job = trained_spam_model(spark, data_dir)
    path = f"{new_work_dir(spark, 'spam_model_copy')}/model"
    save_sequence_model(spark, path, job.model)
    copy = load_sequence_model(spark, path)
    before = job.test_scores.select("msg_id", F.col("probability").alias("trained_probability"))
    raw = job.prep.messages.join(before.select("msg_id"), "msg_id", "left_semi")
    after = copy.score_texts(raw, "msg_id", "text").withColumnRenamed("probability", "reloaded_probability")
    return before.join(after, "msg_id").withColumn(
        "label", (F.col("reloaded_probability") >= copy.threshold).cast("int"))
