"""Review sentiment: clean -> TF-IDF -> L2 logistic regression -> metrics.

``SentimentJob`` runs the stages lazily and writes each stage's output to its
own work folder under the shared checkpoint root, so later stages read a short
Parquet lineage instead of recomputing the text pipeline.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig, clean_text
from lexiwatch.operators import logistic, metrics, tfidf
from lexiwatch.operators.validation import require_columns
from lexiwatch.session import checkpoint_root, new_work_dir
from lexiwatch.sources import model_store
from lexiwatch.sources.tables import read_table

REVIEW_COLUMNS = ("split", "text", "label")


def clean_reviews(reviews: DataFrame, cleaning: CleaningConfig | None = None) -> DataFrame:
    """``(review_id, split, clean_text, label)``: one row per input row, labels unchanged."""
    require_columns(reviews, REVIEW_COLUMNS, "reviews")
    return reviews.select("review_id", "split", clean_text(F.col("text"), cleaning).alias("clean_text"),
                          F.col("label").cast("int").alias("label"))


def review_quality_counts(reviews: DataFrame) -> DataFrame:
    """Null texts and labels outside {0, 1} per split."""
    y = F.col("label")
    return reviews.groupBy("split").agg(
        F.count_if(F.col("text").isNull()).cast("bigint").alias("null_text"),
        F.count_if(y.isNotNull() & ~y.isin(0, 1)).cast("bigint").alias("bad_label"))


class SentimentJob:
    """One training run of the review classifier, stage by stage."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 cleaning: CleaningConfig | None = None, ngram_range=(1, 2), min_df=2,
                 max_df=0.95, max_features: int | None = 10_000, C: float = 1.0,
                 threshold: float = 0.5):
        self.spark = spark
        self.data_dir = data_dir
        self.work = work_dir or new_work_dir(spark, "sentiment")
        self.cleaning = cleaning or CleaningConfig()
        self.ngram_range = tuple(ngram_range)
        self.min_df, self.max_df, self.max_features = min_df, max_df, max_features
        self.C = C
        self.threshold = threshold

    @property
    def params(self) -> dict:
        return {"C": self.C, "max_features": self.max_features, "ngram_range": self.ngram_range,
                "min_df": self.min_df, "max_df": self.max_df}

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "reviews")

    @cached_property
    def prepared(self) -> DataFrame:
        path = f"{self.work}/prepared"
        clean_reviews(self.reviews, self.cleaning).write.partitionBy("split").parquet(path)
        review_quality_counts(self.reviews).write.parquet(f"{self.work}/prepare_report")
        return self.spark.read.parquet(path)

    @cached_property
    def vocabulary(self) -> DataFrame:
        path = f"{self.work}/vocabulary"
        train = self.prepared.where(F.col("split") == "train")
        tfidf.fit_vocabulary(train, "clean_text", self.ngram_range, self.min_df, self.max_df,
                             self.max_features).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def n_features(self) -> int:
        return tfidf.require_vocabulary(self.vocabulary)

    @cached_property
    def vectors(self) -> DataFrame:
        """``(review_id, split, label, vector)`` for every review with a text, written per split."""
        path = f"{self.work}/vectors"
        tfidf.vectors(self.prepared.where(F.col("clean_text").isNotNull()), self.vocabulary, "review_id",
                      self.n_features, ngram_range=self.ngram_range).write.partitionBy("split").parquet(path)
        return self.spark.read.parquet(path)

    @property
    def features(self) -> DataFrame:
        """``(review_id, split, term_id, weight)`` for every term of every review."""
        return self.vectors.select("review_id", "split", F.inline("vector"))

    def labelled_vectors(self, split: str) -> DataFrame:
        """The vectors of ``labelled`` rows."""
        return self.vectors.where((F.col("split") == split) & F.col("label").isin(0, 1))

    def labelled(self, split: str) -> DataFrame:
        """Rows that take part in training or evaluation: label 0 or 1 and non-null text."""
        return self.prepared.where((F.col("split") == split) & F.col("label").isin(0, 1)
                                   & F.col("clean_text").isNotNull())

    @cached_property
    def model(self) -> logistic.LinearModel:
        return logistic.fit_vectors(self.spark, self.labelled_vectors("train"), self.n_features, C=self.C)

    def margin(self, vector: Column) -> Column:
        m = self.model
        return logistic.row_margins(vector, m.coefficients, m.bias, self.n_features)

    @cached_property
    def test_predictions(self) -> DataFrame:
        """Test rows with probability and the evaluation rule (class 1 when p > threshold)."""
        path = f"{self.work}/test_predictions"
        scored = self.labelled_vectors("test").select("review_id", "label", self.margin(F.col("vector")).alias("margin"))
        scored.withColumn("probability", logistic.sigmoid(F.col("margin"))).withColumn(
            "prediction", (F.col("probability") > F.lit(self.threshold)).cast("int")).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def counts(self) -> DataFrame:
        return metrics.confusion_counts(self.test_predictions)

    def text_features(self, docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """TF-IDF weights ``(key, term_id, weight)`` of raw texts under the fitted vocabulary."""
        cleaned = docs.select(key_col, clean_text(F.col(text_col), self.cleaning).alias("clean_text"))
        return tfidf.transform(cleaned, self.vocabulary, key_col, "clean_text", self.ngram_range,
                               vocab_rows=self.n_features)

    def text_vectors(self, docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """``docs`` with the TF-IDF weights of its raw texts in ``vector`` in place of the text."""
        cleaned = docs.withColumn(text_col, clean_text(F.col(text_col), self.cleaning))
        return tfidf.vectors(cleaned, self.vocabulary, key_col, self.n_features, text_col, self.ngram_range)

    def score_texts(self, docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Score raw texts: clean, weight with the fitted vocabulary, sigmoid(w.x + b)."""
        m = self.model
        return score_with_stored_model(
            model_store.StoredLinearModel(self.vocabulary, m.coefficients, m.bias, self.threshold, self.cleaning,
                                          self.ngram_range, self.n_features, version=0), docs, key_col, text_col)

    def coefficient_table(self) -> DataFrame:
        m = self.model
        bias = self.spark.createDataFrame([(-1, None, m.bias)], "term_id int, term string, coef double")
        per_term = self.vocabulary.select("term_id", "term").join(
            m.coefficients, "term_id", "left").select(
            "term_id", "term", F.coalesce(F.col("coef"), F.lit(0.0)).alias("coef"))
        return per_term.unionByName(bias)

    def save_model(self, path: str, force: bool = False) -> int:
        m = self.model
        return model_store.save_linear_model(
            self.spark, path, self.vocabulary, m.coefficients, m.bias, self.n_features,
            threshold=self.threshold, cleaning=self.cleaning, ngram_range=self.ngram_range,
            force=force)


def score_with_stored_model(stored: model_store.StoredLinearModel, docs: DataFrame, key_col: str,
                            text_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *keep, margin, probability)`` of raw texts, by a model read back from its tables.

    Texts are cleaned, weighted and scored inside their rows; a null one scores the bias alone.
    """
    cleaned = docs.select(key_col, *keep, clean_text(F.col(text_col), stored.cleaning).alias("clean_text"))
    vectors = tfidf.vectors(cleaned, stored.vocabulary, key_col, stored.n_features, ngram_range=stored.ngram_range)
    margin = logistic.row_margins(F.col("vector"), stored.coefficients, stored.bias, stored.n_features)
    return vectors.select(key_col, *keep, margin.alias("margin")).withColumn("probability", logistic.sigmoid(F.col("margin")))


_TRAINED: dict = {}


def _source_signature(spark: SparkSession, path: str) -> tuple:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (str(fs.makeQualified(hpath).toString()), summary.getLength(), status.getModificationTime())


def sentiment_stages(spark: SparkSession, data_dir: str) -> SentimentJob:
    """The default review pipeline for ``data_dir``, shared within one application.

    Later jobs in the same application reuse the written stages (prepared
    corpus, vocabulary, features, fitted weights) as long as the review table
    is unchanged -- the same reuse a stage cache gives a batch pipeline.
    Stages still run lazily, on first use.
    """
    from lexiwatch.sources.tables import table_path
    key = (spark.sparkContext.applicationId, _source_signature(spark, table_path(data_dir, "reviews")))
    job = _TRAINED.get(key)
    if job is None:
        job = SentimentJob(spark, data_dir)
        _TRAINED[key] = job
    return job


def trained_sentiment(spark: SparkSession, data_dir: str) -> SentimentJob:
    """``sentiment_stages`` with the classifier fitted."""
    job = sentiment_stages(spark, data_dir)
    if job.model is None:
        raise RuntimeError("the review classifier could not be fitted")
    return job


# ---------------------------------------------------------------------------
# Jobs


def review_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the review corpus; written as Parquet partitioned by split."""
    job = sentiment_stages(spark, data_dir)
    return job.prepared.select("review_id", "split", "clean_text", "label")


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF vocabulary fitted on the cleaned training reviews."""
    return sentiment_stages(spark, data_dir).vocabulary


def review_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised TF-IDF weights of every review under the training vocabulary."""
    return sentiment_stages(spark, data_dir).features.select("review_id", "term_id", "weight")


def sentiment_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training reviews, evaluate on the test split, store model and run record."""
    job = trained_sentiment(spark, data_dir)
    model = job.model
    job.save_model(f"{new_work_dir(spark, 'sentiment_model')}/model")
    result = metrics.with_binary_metrics(job.counts).select(
        F.lit(model.train_rows).cast("bigint").alias("n_train"),
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("n_test"),
        F.lit(job.n_features).cast("bigint").alias("n_features"),
        "accuracy", "precision", "recall", "f1",
        *[F.col(k).cast("bigint").alias(k) for k in ("tn", "fp", "fn", "tp")])
    r = result.first()
    record_evaluation(spark, f"{checkpoint_root(spark)}/lexiwatch/run_history", uuid.uuid4().hex, "train_evaluate",
                      job.params, r)
    return spark.createDataFrame([r], result.schema)


def record_evaluation(spark: SparkSession, history: str, run_id: str, stage: str, params: dict, result: Row,
                      **about) -> None:
    """Append an evaluation to a run history, from one row of binary metrics and counts."""
    model_store.append_run_record(
        spark, history, run_id, stage, params, {k: result[k] for k in ("accuracy", "precision", "recall", "f1")},
        [[result["tn"], result["fp"]], [result["fn"], result["tp"]]], **about)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight per vocabulary term and the bias (term_id -1) of the fitted model."""
    job = trained_sentiment(spark, data_dir)
    path = f"{new_work_dir(spark, 'coefficients')}/coefficients"
    job.coefficient_table().write.parquet(path)
    return spark.read.parquet(path)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    job = trained_sentiment(spark, data_dir)
    return metrics.confusion_matrix(spark, job.test_predictions, "label", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    job = trained_sentiment(spark, data_dir)
    return metrics.classification_report(job.counts)


# Declared quality thresholds of the review classifier.
MIN_ACCURACY = 0.85
MIN_F1 = 0.85


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and F1 thresholds, finite scores, one output per input."""
    job = trained_sentiment(spark, data_dir)
    preds = job.test_predictions
    inputs = job.labelled("test").count()
    m = metrics.binary_metrics(preds).first()
    p = F.col("probability")
    bad = preds.agg(F.count_if(F.isnan(p) | (F.abs(p) == F.lit(float("inf")))).alias("n")).first()["n"]
    scored = preds.count()
    rows = [("min_accuracy", float(m["accuracy"]), MIN_ACCURACY, m["accuracy"] >= MIN_ACCURACY),
            ("min_f1", float(m["f1"]), MIN_F1, m["f1"] >= MIN_F1),
            ("finite_scores", float(bad), 0.0, bad == 0),
            ("one_output_per_input", float(scored - inputs), 0.0, scored == inputs)]
    return spark.createDataFrame(rows, "check string, value double, threshold double, passed boolean")


def majority_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and counts of answering every test row with the commonest training label (smaller on a tie)."""
    reviews = read_table(spark, data_dir, "reviews").where(F.col("label").isin(0, 1))
    majority = reviews.where(F.col("split") == "train").agg(
        F.mode("label", deterministic=True).alias("m")).first()["m"]
    test = reviews.where(F.col("split") == "test").withColumn("prediction", F.lit(majority))
    return metrics.binary_metrics(test).withColumn("majority_label", F.lit(majority).cast("int"))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most frequent training label (smaller on a tie) for every test row."""
    return majority_metrics(spark, data_dir).select(
        "majority_label",
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).cast("bigint").alias("test_rows"),
        "accuracy", "precision", "recall", "f1")


def spot_check(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Score a reproducible sample of test reviews and flag agreement with the label."""
    from lexiwatch.operators.sampling import sample_exact
    job = trained_sentiment(spark, data_dir)
    test = job.reviews.where((F.col("split") == "test") & F.col("label").isin(0, 1)
                             & F.col("text").isNotNull())
    sample = sample_exact(test, "review_id", n, seed).select("review_id", "label", "text")
    scores = job.score_texts(sample, "review_id", "text")
    pred = (F.col("probability") >= F.lit(job.threshold)).cast("int")
    return sample.join(scores, "review_id").select(
        "review_id", "label", "probability", pred.alias("predicted"),
        (pred == F.col("label")).alias("match"))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained model as tables, reload it, and score the test reviews from the copy."""
    job = trained_sentiment(spark, data_dir)
    path = f"{new_work_dir(spark, 'sentiment_model')}/model"
    job.save_model(path)
    stored = model_store.load_linear_model(spark, path)
    test = job.reviews.where((F.col("split") == "test") & F.col("text").isNotNull()).select(
        "review_id", "text")
    scores = score_with_stored_model(stored, test, "review_id", "text")
    return scores.select("review_id", "probability",
                         (F.col("probability") >= F.lit(stored.threshold)).cast("int").alias("label"))
