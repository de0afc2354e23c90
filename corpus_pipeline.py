"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir), works on all that the one before it kept, and
returns the columns of ``documents``; the last returns token ids. Between two stages the
documents are written to shared storage, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm import byte_bpe, exact_dedup, quality_rules, simhash, source_mix
from lexiwatch.llm.common import documents, stored


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source until its share of the words is reached."""
    return source_mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents; ``ids`` are packed little-endian unsigned 32-bit integers.

    ``decoded_sha256`` is the digest of the text that they decode to, to compare with the source.
    """
    return byte_bpe.encoded_documents(docs).withColumn("decoded", F.sha2("decoded", 256)).withColumnRenamed(
        "decoded", "decoded_sha256")


STAGES = [("quality rules", quality), ("exact dedup", exact_copies), ("near dedup", near_copies),
          ("source mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
