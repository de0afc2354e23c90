"""Text models stored as tables in one folder.

Layout of a linear model: ``<path>/version=<k>/{vocabulary,coefficients,settings}``. The settings
row (bias, threshold, cleaning flags, n-gram range) is written last and marks
the version complete. Saving into an existing folder fails unless forced; a
forced save adds a new version, so no earlier model file is ever removed.
Loading reads the newest complete version from the written tables alone.
A sequence model has the tables ``vocabulary``, ``embedding`` and ``settings``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig, clean_text
from lexiwatch.operators.sequence_model import flat_network, score_sequences, shaped_network
from lexiwatch.operators.sequences import encode_sequences
from lexiwatch.session import list_dirs, path_exists


class ModelExistsError(FileExistsError):
    pass


@dataclass
class StoredLinearModel:
    vocabulary: DataFrame  # term, term_id, doc_freq, idf
    coefficients: DataFrame  # term_id, coef
    bias: float
    threshold: float
    cleaning: CleaningConfig
    ngram_range: tuple[int, int]
    n_features: int
    version: int


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in list_dirs(spark, path):
        if name.startswith("version="):
            k = int(name.split("=", 1)[1])
            if path_exists(spark, f"{path}/{name}/settings/_SUCCESS"):
                out.append(k)
    return sorted(out)


def save_linear_model(spark: SparkSession, path: str, vocabulary: DataFrame, coefficients: DataFrame,
                      bias: float, n_features: int, threshold: float = 0.5,
                      cleaning: CleaningConfig | None = None,
                      ngram_range: tuple[int, int] = (1, 2), force: bool = False) -> int:
    """Write all model parts under ``path``; returns the version written."""
    cleaning = cleaning or CleaningConfig()
    if path_exists(spark, path) and not force:
        raise ModelExistsError(f"a model already exists at {path}; pass force=True to add a version")
    existing = [int(n.split("=", 1)[1]) for n in list_dirs(spark, path) if n.startswith("version=")]
    version = (max(existing) + 1) if existing else 1
    base = f"{path}/version={version}"
    vocabulary.select("term", "term_id", "doc_freq", "idf").write.mode("errorifexists").parquet(
        f"{base}/vocabulary")
    coefficients.select("term_id", "coef").write.mode("errorifexists").parquet(f"{base}/coefficients")
    settings = spark.createDataFrame(
        [(float(bias), float(threshold), json.dumps(cleaning.as_dict()), int(ngram_range[0]),
          int(ngram_range[1]), int(n_features))],
        "bias double, threshold double, cleaning string, ngram_lo int, ngram_hi int, n_features int")
    settings.coalesce(1).write.mode("errorifexists").parquet(f"{base}/settings")
    return version


def load_linear_model(spark: SparkSession, path: str) -> StoredLinearModel:
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete model under {path}")
    version = versions[-1]
    base = f"{path}/version={version}"
    s = spark.read.parquet(f"{base}/settings").first()
    return StoredLinearModel(
        vocabulary=spark.read.parquet(f"{base}/vocabulary"),
        coefficients=spark.read.parquet(f"{base}/coefficients"),
        bias=s["bias"], threshold=s["threshold"],
        cleaning=CleaningConfig(**json.loads(s["cleaning"])),
        ngram_range=(s["ngram_lo"], s["ngram_hi"]), n_features=s["n_features"], version=version)


@dataclass
class SequenceModel:
    """Everything needed to score raw text with the sequence classifier."""

    vocabulary: DataFrame  # token, token_id
    embedding: DataFrame  # token_id, vector
    network: dict[str, np.ndarray]
    cleaning: CleaningConfig
    max_len: int
    threshold: float

    def score_texts(self, docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """``(key, probability)`` per row; a null text is scored as one without tokens."""
        cleaned = docs.select(key_col, clean_text(F.col(text_col), self.cleaning).alias("clean_text"))
        seqs = encode_sequences(cleaned, key_col, "clean_text", self.vocabulary, self.max_len)
        return score_sequences(seqs, key_col, docs.count(), self.embedding, self.network)


def save_sequence_model(spark: SparkSession, path: str, model: SequenceModel) -> None:
    """Write all model parts under ``path``, which must be new."""
    if path_exists(spark, path):
        raise ModelExistsError(f"a model already exists at {path}")
    hidden, embed_dim = model.network["w_hh"].shape[1], model.network["w_ih"].shape[1]
    model.vocabulary.select("token", "token_id").write.parquet(f"{path}/vocabulary")
    model.embedding.select("token_id", "vector").write.parquet(f"{path}/embedding")
    spark.createDataFrame(
        [(flat_network(model.network).tolist(), embed_dim, hidden, json.dumps(model.cleaning.as_dict()),
          model.max_len, model.threshold)],
        "network array<double>, embed_dim int, hidden int, cleaning string, max_len int, threshold double"
    ).coalesce(1).write.parquet(f"{path}/settings")


def load_sequence_model(spark: SparkSession, path: str) -> SequenceModel:
    s = spark.read.parquet(f"{path}/settings").first()
    return SequenceModel(spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/embedding"),
                         shaped_network(np.array(s["network"]), s["embed_dim"], s["hidden"]),
                         CleaningConfig(**json.loads(s["cleaning"])), s["max_len"], s["threshold"])


def append_run_record(spark: SparkSession, runs_path: str, run_id: str, stage: str,
                      params: dict, metrics: dict, confusion: list[list[int]], experiment_id: str | None = None,
                      start_time: int | None = None) -> None:
    """Append one run record (params, metrics, confusion matrix) to a run-history table."""
    row = [(run_id, experiment_id, start_time, stage, {k: str(v) for k, v in params.items()},
            {k: float(v) for k, v in metrics.items()}, confusion)]
    df = spark.createDataFrame(
        row, "run_id string, experiment_id string, start_time bigint, stage string, params map<string,string>, "
             "metrics map<string,double>, confusion_matrix array<array<bigint>>")
    df.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(runs_path)
