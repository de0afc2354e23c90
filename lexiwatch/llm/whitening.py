"""Principal components and whitened coordinates of an embedding table, by shifted Cholesky QR.

The centred rows A are never gathered, and no orthogonal factor is written. Each pass goes over
the stored rows, solves them against the triangular factor known so far, and sums
their Gram matrix over the cluster. Its Cholesky factor, taken after a small shift of the
diagonal, is multiplied onto the factor. The shift lets the first pass succeed on ill-conditioned
rows; the later passes restore orthogonality. At the end A = QR with R of the size of the
dimensions alone, so the singular value decomposition of R gives the components.

Only sums of that size reach Spark's driver, whatever the number of rows.

Rows whose vector is null, empty, or holds null or non-finite entries take no part, nor do
vectors whose length is not the commonest one (the longer of equals). Repeated vectors are fitted
once and all get coordinates. Ties between variances leave the choice of axes open. Directions
without variance have no whitened coordinate and are left out, so an empty table, or one with a
single distinct vector, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.common import stored
from lexiwatch.sources.tables import read_table

#: Passes over the rows: one that may need its shift, two that restore orthogonality.
PASSES = 3
#: Rows that are multiplied at a time.
BLOCK = 4096
#: Variances below this share of the largest count as none.
NO_VARIANCE = 1e-13


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def of_common_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the commonest length."""
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size(vector) == (common.n if common else 0))


@dataclass
class Whitening:
    """What a fit found: ``axes`` has a column per component, by falling ``variances``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n, with the whole part of the mean taken off in integers."""
    return (x - sums // n).astype(np.float64) - (sums % n) / n


def _gram(vectors: DataFrame, carry, size: int) -> np.ndarray:
    """Sum of y'y over y = carry(x) for all rows x of ``vectors`` (x)."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                y = carry(np.stack(batch["x"].iloc[at:at + BLOCK]))
                total += y.T @ y
        yield pd.DataFrame({"row": np.repeat(np.arange(size), size), "col": np.tile(np.arange(size), size),
                            "value": total.ravel()})

    cells = (vectors.select("x").mapInPandas(partial, "row int, col int, value double")
             .groupBy("row", "col").agg(F.sum("value").alias("value")).collect())
    gram = np.zeros((size, size))
    for cell in cells:
        gram[cell.row, cell.col] = cell.value
    return (gram + gram.T) / 2


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on the rows of ``vectors`` (x: equally long arrays of whole numbers), or None without variance."""
    entries = vectors.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(
        F.sum("c").alias("s"), F.count("c").alias("n")).orderBy("at").collect()
    if not entries:
        return None
    size, n, sums = len(entries), entries[0].n, np.array([e.s for e in entries], np.int64)
    factor = np.eye(size)
    for _ in range(PASSES):
        gram = _gram(vectors, lambda x: np.linalg.solve(factor.T, _centred(x, n, sums).T).T, size)
        norm = np.linalg.norm(gram, 2)
        if norm == 0:
            return None
        shift = 11 * (size + 1) * np.finfo(float).eps * norm
        factor = np.linalg.cholesky(gram + shift * np.eye(size)).T @ factor
    _, singular, axes = np.linalg.svd(factor)
    variances = singular ** 2 / n
    some = variances > NO_VARIANCE * variances[0]
    return Whitening(n, sums, axes[some].T, variances[some], float(variances.sum()))


def identity_error(vectors: DataFrame, fit: Whitening, components: int) -> float:
    """Largest entry by which the covariance of the whitened fit rows misses the identity."""
    scaled = fit.axes[:, :components] / np.sqrt(fit.variances[:components])
    size = scaled.shape[1]
    return float(np.abs(_gram(vectors, lambda x: fit.centred(x) @ scaled, size) / fit.n - np.eye(size)).max())


def _deviation(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """Sum of (n x - sums)^2 per row, exactly."""
    apart = fit.n * (x - fit.sums // fit.n) - fit.sums % fit.n
    if float(np.abs(apart).max()) ** 2 * x.shape[1] < 2 ** 62:
        return (apart * apart).sum(axis=1)
    exact = [sum(int(c) ** 2 for c in row) for row in apart]
    return np.array([v if v < 2 ** 63 else None for v in exact], dtype=object)


def whitened_rows(rows: DataFrame, fit: Whitening, components: int) -> DataFrame:
    """A row per row of ``rows`` (vec_id, x) and component: its whitened coordinate and share of the variance.

    ``deviation`` is null where it does not fit a long.
    """
    scaled = fit.axes[:, :components] / np.sqrt(fit.variances[:components])
    size, shares = scaled.shape[1], fit.variances[:components] / fit.total

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                x = np.stack(part["x"])
                yield pd.DataFrame({
                    "vec_id": part["vec_id"].repeat(size).array, "component": np.tile(np.arange(1, size + 1), len(part)),
                    "n": fit.n, "deviation": np.repeat(_deviation(x, fit), size),
                    "whitened": (fit.centred(x) @ scaled).ravel(), "explained": np.tile(shares, len(part))})

    return rows.select("vec_id", "x").mapInPandas(
        project, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double")


def whiten(rows: DataFrame, components: int = 16) -> DataFrame:
    """Fit on the distinct vectors of ``rows`` (vec_id, x) and return the coordinates of all rows."""
    vectors = stored(rows.select("x").distinct(), "whitening")
    fit = fit_whitening(vectors)
    if fit is None:
        return (rows.where("false").select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
            ("explained", "double"), ("identity_error", "double"))]))
    return whitened_rows(rows, fit, components).withColumn(
        "identity_error", F.lit(identity_error(vectors, fit, components)))


def whole_vectors(embeddings: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x) of the usable rows of ``embeddings`` (vec_id, embedding), as whole numbers on a grid."""
    rows = of_common_length(embeddings.where(usable("embedding")), "embedding")
    return rows.select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("bigint")).alias("x"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whiten(whole_vectors(read_table(spark, data_dir, "embeddings")))
