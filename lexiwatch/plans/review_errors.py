"""Where the review classifier goes wrong, and which terms misled it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.operators.logistic import sigmoid
from lexiwatch.plans.sentiment import SentimentJob, trained_sentiment

MISLEADING_TERMS = 5


def review_errors(job: SentimentJob, n_terms: int = MISLEADING_TERMS) -> DataFrame:
    """``(review_id, label, probability, in_train, misleading_terms)`` per test review with a wrong class.

    ``in_train`` tells whether a training review has the same clean text. ``misleading_terms`` are the
    terms whose weight times coefficient pushes furthest to the wrong side, strongest first, at most ``n_terms``.
    """
    scored = job.labelled_vectors("test").select(
        "review_id", "label", "vector", sigmoid(job.margin(F.col("vector"))).alias("probability"))
    wrong = scored.where((F.col("probability") > job.threshold).cast("int") != F.col("label"))

    # the coefficient table has a row for each term of the bounded vocabulary
    coefficients = F.broadcast(job.coefficient_table())
    push = F.col("weight") * F.col("coef") * F.when(F.col("label") == 0, 1).otherwise(-1)
    pushes = wrong.select("review_id", "label", "probability", F.inline_outer("vector")).join(
        coefficients, "term_id", "left").withColumn("push", push)
    told = F.array_sort(F.collect_list(F.when(F.col("push") > 0, F.struct((-F.col("push")).alias("order"), "term"))))
    errors = pushes.groupBy("review_id", "label", "probability").agg(
        F.slice(told, 1, n_terms)["term"].alias("misleading_terms"))

    texts = job.prepared.where("split = 'test'").select("review_id", "clean_text").join(
        wrong.select("review_id"), "review_id", "left_semi")
    known = job.prepared.where("split = 'train'").select("clean_text").join(
        texts.select("clean_text"), "clean_text", "left_semi").distinct()
    in_train = texts.join(known, "clean_text", "left_semi").select("review_id", F.lit(True).alias("seen"))
    return errors.join(in_train, "review_id", "left").select(
        "review_id", "label", "probability", F.coalesce("seen", F.lit(False)).alias("in_train"), "misleading_terms")


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews that the trained classifier gets wrong, with the terms that misled it."""
    return review_errors(trained_sentiment(spark, data_dir))
