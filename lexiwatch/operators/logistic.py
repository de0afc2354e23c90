"""Binary L2 logistic regression on long-form sparse features.

Objective: ``0.5 * (|w|^2 + b^2) + C * sum(logloss)`` -- the bias is penalised
like any weight. MLlib's L-BFGS solver minimises
``mean(logloss) + regParam/2 * |w|^2`` and never penalises its own intercept,
so the bias is fitted as an ordinary coefficient of an all-ones column with
``fitIntercept=False`` and ``regParam = 1 / (C * n)``. One all-zero row is added
to the training set: its loss is constant and its gradient zero, so the
optimum is unchanged, but it keeps the bias column from being constant (MLlib
pins the coefficient of a constant column to zero). ``n`` then counts that row.

Sparse rows are written once in the storage layout of ``VectorUDT`` and read back
as vectors, so no row passes through Python and every iteration reads finished ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lexiwatch.operators.tfidf import VECTOR
from lexiwatch.session import new_work_dir

# Coefficient tables up to this many rows are broadcast for scoring.
BROADCAST_COEF_ROWS = 2_000_000
# Training rows of one task: enough work to outweigh starting the task in each iteration.
ROWS_PER_TASK = 20_000
TRAINING_ROW = StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])


@dataclass
class LinearModel:
    """Fitted weights: ``coefficients`` is ``(term_id int, coef double)``."""

    coefficients: DataFrame
    bias: float
    n_features: int
    train_rows: int


def _stored_vectors(spark: SparkSession, rows: DataFrame, n: int, size: int) -> DataFrame:
    """``rows`` (label, vector) as MLlib training rows, the bias at index ``size``."""
    layout = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.lit(size + 1).alias("size"),
        F.concat(F.col("vector.term_id"), F.col("bias.term_id")).alias("indices"),
        F.concat(F.col("vector.weight"), F.col("bias.weight")).alias("values"))
    path = f"{new_work_dir(spark, 'logistic')}/rows"
    rows.repartition(math.ceil((n + 1) / ROWS_PER_TASK)).select("label", layout.alias("features")).write.parquet(path)
    return spark.read.schema(TRAINING_ROW).parquet(path)


def fit_vectors(spark: SparkSession, rows: DataFrame, n_features: int, C: float = 1.0, max_iter: int = 1000,
                tol: float = 1e-12) -> LinearModel:
    """Fit the penalised-bias objective to ``rows`` (label, vector); an empty vector leaves the bias alone."""
    n = rows.count()
    bias = F.array(F.struct(F.lit(n_features).alias("term_id"), F.lit(1.0).alias("weight"))).cast(VECTOR)
    none = F.array().cast(VECTOR)
    zero = spark.range(1).select(F.lit(0.0).alias("label"), none.alias("vector"), none.alias("bias"))
    labelled = rows.select(F.col("label").cast("double").alias("label"), "vector", bias.alias("bias"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                            standardization=False, elasticNetParam=0.0,
                            regParam=1.0 / (C * (n + 1)), maxIter=max_iter, tol=tol,
                            family="binomial")
    model = lr.fit(_stored_vectors(spark, labelled.unionByName(zero), n, n_features))
    weights = model.coefficients.toArray().tolist()
    coef = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(weights[:n_features])], "term_id int, coef double")
    return LinearModel(coefficients=coef, bias=float(weights[n_features]),
                       n_features=n_features, train_rows=n)


def fit_logistic(spark: SparkSession, features: DataFrame, labels: DataFrame, key_col: str,
                 label_col: str, n_features: int, C: float = 1.0, max_iter: int = 1000,
                 tol: float = 1e-12) -> LinearModel:
    """``fit_vectors`` for long-form features; labelled rows without features take part."""
    entries = features.groupBy(key_col).agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).cast(VECTOR).alias("vector"))
    rows = labels.select(key_col, F.col(label_col).alias("label")).join(entries, key_col, "left").select(
        "label", F.coalesce("vector", F.array().cast(VECTOR)).alias("vector"))
    return fit_vectors(spark, rows, n_features, C, max_iter, tol)


def row_margins(vector: Column, coefficients: DataFrame, bias: float, n_features: int) -> Column:
    """``w.x + b`` of each row's ``VECTOR``, computed inside the row.

    The coefficients go to every task as one array, as they do in each iteration of the fit.
    """
    w = np.zeros(n_features)
    for r in coefficients.select("term_id", "coef").collect():
        w[r.term_id] = r.coef

    def margins(batch: pa.Array) -> pa.Array:
        entries = batch.flatten()
        row = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy(zero_copy_only=False))
        parts = entries.field("weight").to_numpy() * w[entries.field("term_id").to_numpy()]
        return pa.array(np.bincount(row, parts, len(batch)) + bias)

    return F.arrow_udf(margins, "double")(vector)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def linear_scores(features: DataFrame, docs: DataFrame, key_col: str, coefficients: DataFrame,
                  bias: float, coef_rows: int | None = None) -> DataFrame:
    """``(key, margin, probability)`` for every row of ``docs``.

    Rows with no known term score ``sigmoid(bias)``.
    """
    c = coefficients.select("term_id", "coef")
    if coef_rows is not None and coef_rows <= BROADCAST_COEF_ROWS:
        c = F.broadcast(c)
    dots = features.join(c, on="term_id", how="inner").groupBy(key_col).agg(
        F.sum(F.col("weight") * F.col("coef")).alias("dot"))
    margin = F.coalesce(F.col("dot"), F.lit(0.0)) + F.lit(float(bias))
    return docs.select(key_col).join(dots, on=key_col, how="left").select(
        F.col(key_col), margin.alias("margin"),
        sigmoid(margin).alias("probability"))
