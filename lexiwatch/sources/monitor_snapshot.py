"""Drift-monitor snapshots: baseline value counts, vocabulary and settings as tables.

A snapshot folder holds ``baseline`` (feature, value, cnt), ``vocabulary``
(term, term_id, idf), ``settings`` (one row) and optionally ``stats`` (the
prediction monitor's statistics). A monitor restored from it needs nothing else.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexiwatch.functions.text import CleaningConfig


@dataclass
class DriftSnapshot:
    baseline: DataFrame
    vocabulary: DataFrame
    n: int
    n_features: int
    threshold: float
    detector: str
    min_rows: int
    cleaning: CleaningConfig
    ngram_range: tuple[int, int]


def save_snapshot(spark: SparkSession, path: str, snap: DriftSnapshot, stats: DataFrame | None = None) -> None:
    snap.baseline.select("feature", "value", "cnt").write.mode("errorifexists").parquet(f"{path}/baseline")
    snap.vocabulary.select("term", "term_id", "idf").write.mode("errorifexists").parquet(f"{path}/vocabulary")
    if stats is not None:
        stats.write.mode("errorifexists").parquet(f"{path}/stats")
    settings = spark.createDataFrame(
        [(snap.n, snap.n_features, snap.threshold, snap.detector, snap.min_rows,
          json.dumps(snap.cleaning.as_dict()), snap.ngram_range[0], snap.ngram_range[1])],
        "n bigint, n_features int, threshold double, detector string, min_rows int, cleaning string, "
        "ngram_lo int, ngram_hi int")
    settings.coalesce(1).write.mode("errorifexists").parquet(f"{path}/settings")


def load_snapshot(spark: SparkSession, path: str) -> DriftSnapshot:
    s = spark.read.parquet(f"{path}/settings").first()
    return DriftSnapshot(
        baseline=spark.read.parquet(f"{path}/baseline"), vocabulary=spark.read.parquet(f"{path}/vocabulary"),
        n=int(s["n"]), n_features=int(s["n_features"]), threshold=float(s["threshold"]), detector=s["detector"],
        min_rows=int(s["min_rows"]), cleaning=CleaningConfig(**json.loads(s["cleaning"])),
        ngram_range=(int(s["ngram_lo"]), int(s["ngram_hi"])))
