"""Spam detection data preparation: split, label mapping, cleaning, vocabulary, sequences."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig, clean_text
from lexiwatch.operators import sequences as seq
from lexiwatch.operators.sampling import stratified_split as _stratified_split
from lexiwatch.operators.validation import (SPAM_LABEL_MAP, canonical_spam_label, map_labels,
                                            require_columns, unknown_labels)
from lexiwatch.session import new_work_dir
from lexiwatch.sources.tables import read_table


def split_messages(messages: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Stratified by the canonical label (null is a class); adds ``split``."""
    with_class = messages.withColumn("__class", canonical_spam_label(F.col("label")))
    return _stratified_split(with_class, "msg_id", "__class", test_size, seed).drop("__class")


class SpamJob:
    """Preparation stages of the message classifier, each written to a work folder."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 cleaning: CleaningConfig | None = None, max_len: int = 50, min_freq: int = 1):
        self.spark = spark
        self.data_dir = data_dir
        self.work = work_dir or new_work_dir(spark, "spam")
        self.cleaning = cleaning or CleaningConfig()
        self.max_len = max_len
        self.min_freq = min_freq

    @cached_property
    def messages(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "spam_messages")

    @cached_property
    def prepared(self) -> DataFrame:
        """``(msg_id, split, clean_text, label float)``; unknown labels quarantined."""
        require_columns(self.messages, ("text", "label"), "spam_messages")
        split = split_messages(self.messages)
        mapped = split.withColumn("__y", map_labels(canonical_spam_label(F.col("label")), SPAM_LABEL_MAP))
        unknown_labels(self.messages, "label", SPAM_LABEL_MAP).write.parquet(f"{self.work}/quarantine_labels")
        mapped.where(F.col("__y").isNull()).select("msg_id", "label").write.parquet(
            f"{self.work}/quarantine_rows")
        kept = mapped.where(F.col("__y").isNotNull()).select(
            "msg_id", "split", clean_text(F.col("text"), self.cleaning).alias("clean_text"),
            F.col("__y").alias("label"))
        path = f"{self.work}/prepared"
        kept.write.partitionBy("split").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def vocabulary(self) -> DataFrame:
        path = f"{self.work}/vocabulary"
        train = self.prepared.where(F.col("split") == "train")
        seq.token_vocabulary(train, "msg_id", "clean_text", self.min_freq).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def sequences(self) -> DataFrame:
        path = f"{self.work}/sequences"
        enc = seq.encode_sequences(self.prepared, "msg_id", "clean_text", self.vocabulary, self.max_len,
                                   keep=("split", "label"))
        enc.write.partitionBy("split").parquet(path)
        return self.spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_messages(read_table(spark, data_dir, "spam_messages")).select("msg_id", "split")


def unknown_spam_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_labels(read_table(spark, data_dir, "spam_messages"), "label", SPAM_LABEL_MAP)


def spam_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpamJob(spark, data_dir).prepared.select("msg_id", "split", "clean_text", "label")


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpamJob(spark, data_dir).vocabulary


def spam_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return SpamJob(spark, data_dir).sequences.select("msg_id", "split", "input_ids", "label")


# Reference SQL (DuckDB) for the label checks and the stratified split.
UNKNOWN_SPAM_LABELS_SQL = """
SELECT label, count(*) AS rows FROM spam_messages
WHERE label IS NULL OR (CASE WHEN label = 'ham' THEN 'not_spam' ELSE label END) NOT IN ('spam', 'not_spam')
GROUP BY label
"""

STRATIFIED_SPLIT_SQL = """
WITH c AS (SELECT msg_id, CASE WHEN label = 'ham' THEN 'not_spam' ELSE label END AS cls,
                  md5('42:' || CAST(msg_id AS VARCHAR)) AS h FROM spam_messages),
n AS (SELECT cls, count(*) AS n_c FROM c GROUP BY cls),
q AS (SELECT cls, n_c, n_c // 5 AS base, n_c % 5 AS rem,
             (sum(n_c) OVER () + 4) // 5 - sum(n_c // 5) OVER () AS spare,
             row_number() OVER (ORDER BY n_c % 5 DESC, cls ASC NULLS FIRST) AS ord FROM n),
quota AS (SELECT cls, base + CASE WHEN ord <= spare AND rem > 0 THEN 1 ELSE 0 END AS quota FROM q),
r AS (SELECT msg_id, cls, row_number() OVER (PARTITION BY cls ORDER BY h, msg_id) AS rk FROM c)
SELECT msg_id, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota ON r.cls IS NOT DISTINCT FROM quota.cls
"""
