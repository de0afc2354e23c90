"""Exact duplicates, found without gathering a large group of copies in one task.

Texts are equal when they agree after all ASCII white space is deleted. Copies are
combined in three steps: within each input partition, then per digest and salt, and
last across the salts of a digest. The whole normalised text is part of the grouping
key at every step, so two texts are never joined on a digest alone.

A null text counts as empty, and all empty texts are equal. Null ids come after all
others when the smallest id decides. Of rows that repeat an id and a text, one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, keep_rows, row_key, text_or_empty, without_spaces

#: A group of copies is spread over so many tasks before its winners meet.
SALTS = 16


def find_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its group of equal texts.

    Returns doc_id, keep_id (the row with the most code points, then the smallest id),
    group_size, kept, digest (of the normalised text) and the columns of ``row_key``.
    """
    rows = docs.select("doc_id", *row_key(), F.length(text_or_empty()).alias("chars"),
                       without_spaces(text_or_empty()).alias("content"))
    rows = rows.withColumns({"digest": F.sha2("content", 256),
                             "salt": F.pmod(F.xxhash64("doc_id", "__text"), F.lit(salts)).cast("int")})
    # The first grouping combines copies inside each input partition before its shuffle.
    best = F.max(F.struct("chars", F.col("doc_id").isNotNull().alias("has_id"), (-F.col("doc_id")).alias("order")))
    salted = rows.groupBy("digest", "salt", "content").agg(F.count(F.lit(1)).alias("n"), best.alias("best"))
    groups = salted.groupBy("digest", "content").agg(
        F.sum("n").alias("group_size"), F.max("best").alias("best"), F.collect_set("salt").alias("salts"))
    # The way back is salted too: a group's rows meet its winner in as many tasks as before.
    winners = groups.select("digest", "group_size", F.col("best.chars").alias("best_chars"),
                            (-F.col("best.order")).alias("keep_id"), F.explode("salts").alias("salt"))
    same_row = Window.partitionBy("digest", "salt", "doc_id", "__text").orderBy("chars")
    kept = ((F.col("chars") == F.col("best_chars")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
            & (F.row_number().over(same_row) == 1))
    return (rows.drop("content").join(winners, ["digest", "salt"])
            .select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", "__id", "__no_id", "__text"))


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns."""
    return keep_rows(docs, find_copies(docs).where("kept"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each document's text, and how many share it."""
    return find_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
