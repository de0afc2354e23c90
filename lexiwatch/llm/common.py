"""Small pieces shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.session import new_work_dir
from lexiwatch.sources.tables import read_table

#: ASCII white space, the separator of words in every operator that counts plain words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]++"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a frame to a fresh shared folder and read it back: later steps neither
    recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(col: str = "text") -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def without_spaces(text: Column) -> Column:
    """The text with every ASCII white-space character deleted."""
    for char in " \t\n\x0b\f\r":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Columns that identify a document for an equality join, null ids included.

    The text's hash tells rows with a null or repeated id apart and spreads them
    over the partitions.
    """
    return [F.coalesce(F.col(id_col), F.lit(0)).cast("bigint").alias("__id"),
            F.col(id_col).isNull().alias("__no_id"),
            F.xxhash64(text_or_empty(text_col)).alias("__text")]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (columns of :func:`row_key`), once each.

    All columns come back unchanged, whatever their names. Rows that agree in id
    and text are copies of one document; one of them is returned.
    """
    keys = ["__id", "__no_id", "__text"]
    packed = docs.select(*row_key(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    return (packed.join(kept.select(*keys), keys, "left_semi")
            .dropDuplicates(keys).select("__row.*"))
