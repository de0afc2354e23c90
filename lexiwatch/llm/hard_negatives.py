"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Anchors meet all rows in a grid of blocks, so that each task holds a bounded part of both. Most
pairs are settled on one bit per dimension. Every vector is rotated at random and keeps the signs
of its rotated entries (its code), its length, and its alignment, the inner product with its
code. An anchor's product with a code takes a few popcounts, as its rotated entries are rounded
to ``PLANES`` bits. What the code leaves out of the row is orthogonal to the code, so by the
Cauchy-Schwarz inequality the true score lies within a known distance of the estimate. This holds
for certain, not only likely: rows whose interval cannot reach the result are dropped, and the
others are scored in integers.

Rows with a null id or label take no part, nor do those whose vector is null, empty or of another
length than the commonest, or holds null or non-finite entries. Rows that agree in id, label and
vector count once. Of equal scores the smaller id comes first. Anchors without positives, or
without rows in range, have no rows in the result; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.llm.common import stored
from lexiwatch.llm.whitening import of_common_length, usable
from lexiwatch.sources.tables import read_table

#: Rows and anchors of one cell of the grid, about.
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
#: Bits that a rotated entry of an anchor is rounded to.
PLANES = 6
ROTATION_SEED = 20
ANCHOR = ["anchor_id", "anchor_tag"]


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each call."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """The rotated vectors, padded to whole words of 64 bits first."""
    pad = -vectors.shape[1] % 64
    return np.pad(vectors.astype(np.float64), ((0, 0), (0, pad))) @ rotation(vectors.shape[1] + pad)


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(rows: DataFrame) -> DataFrame:
    """Add code, alignment and length to rows (id, tag, label, v)."""
    def of(batches):
        for batch in batches:
            if len(batch):
                turned = _rotated(np.stack(batch["v"]))
                yield batch.assign(code=list(_packed(turned > 0).view(np.int64)),
                                   alignment=np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]),
                                   length=np.linalg.norm(turned, axis=1))

    return rows.mapInPandas(of, "id bigint, tag bigint, label int, v array<bigint>, code array<bigint>, "
                                "alignment double, length double")


def score_bounds(anchor: np.ndarray, codes: np.ndarray, alignment: np.ndarray,
                 length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of one rotated anchor with all encoded rows."""
    size, low = len(anchor), anchor.min()
    step = max((anchor.max() - low) / (2 ** PLANES - 1), 1e-300)
    levels = np.rint((anchor - low) / step).astype(np.int64)
    rounded = low + step * levels
    inside = low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    for plane in range(PLANES):
        both = codes & _packed((levels >> plane & 1).astype(bool))
        inside = inside + step * 2 ** plane * np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    along = (2 * inside - rounded.sum()) / np.sqrt(size)
    slack = np.abs(anchor - rounded).sum() / np.sqrt(size)
    own = np.linalg.norm(anchor)
    across = np.sqrt(np.maximum(own ** 2 - np.maximum(np.abs(along) - slack, 0) ** 2, 0))
    rest = np.sqrt(np.maximum(length ** 2 - alignment ** 2, 0))
    reach = alignment * slack + across * rest + 1e-6 * own * length + 1e-6
    return alignment * along - reach, alignment * along + reach


def _nth_largest(values: np.ndarray, n: int) -> float:
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


class _Cell:
    """The rows of one cell of the grid, as arrays."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.tags, self.labels = (rows[c].to_numpy() for c in ("id", "tag", "label"))
        self.vectors = np.stack(rows["v"])
        self.codes = np.stack(rows["code"]).view(np.uint64)
        self.alignment, self.length = rows["alignment"].to_numpy(), rows["length"].to_numpy()

    def bounds(self, turned: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return score_bounds(turned, self.codes[chosen], self.alignment[chosen], self.length[chosen])


def _meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, score, schema: str) -> DataFrame:
    """Apply ``score`` (cell, anchors, rotated anchors) to every cell of the grid of rows and anchors."""
    slices, groups = -(-n_rows // ROW_BLOCK), -(-n_anchors // ANCHOR_BLOCK)

    def number(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.withColumn("slice", F.pmod(F.xxhash64("id", "tag"), F.lit(slices)).cast("int")).withColumn("group", number(groups))
    right = anchors.withColumn("group", F.pmod(F.xxhash64(*ANCHOR), F.lit(groups)).cast("int")).withColumn("slice", number(slices))

    def run(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            found = list(score(_Cell(block), queries, _rotated(np.stack(queries["q"]))))
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return left.groupBy("slice", "group").cogroup(right.groupBy("slice", "group")).applyInPandas(run, schema)


def _top(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id", "tag")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _positives(n: int):
    def score(cell: _Cell, anchors: pd.DataFrame, turned: np.ndarray):
        for anchor, q in zip(anchors.itertuples(), turned):
            same = np.flatnonzero((cell.labels == anchor.label) & ((cell.ids != anchor.anchor_id) | (cell.tags != anchor.anchor_tag)))
            low, high = cell.bounds(q, same)
            same = same[high >= _nth_largest(low, n)]
            scores = cell.vectors[same] @ anchor.q
            best = _best(cell.ids[same], scores, n)
            yield pd.DataFrame({"anchor_id": anchor.anchor_id, "anchor_tag": anchor.anchor_tag,
                                "id": cell.ids[same][best], "tag": cell.tags[same][best], "score": scores[best]})

    return score


def _negatives(n: int, least: int, most: int):
    def score(cell: _Cell, anchors: pd.DataFrame, turned: np.ndarray):
        for anchor, q in zip(anchors.itertuples(), turned):
            other = np.flatnonzero(cell.labels != anchor.label)
            low, high = cell.bounds(q, other)
            ranges = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in anchor.positives]
            wanted = np.zeros(len(other), bool)
            for floor, ceiling in ranges:
                sure = low[(low >= floor) & (high <= ceiling)]
                wanted |= (high >= max(floor, _nth_largest(sure, n))) & (low <= ceiling)
            other = other[wanted]
            scores = cell.vectors[other] @ anchor.q
            for p, (floor, ceiling) in zip(anchor.positives, ranges):
                fit = np.flatnonzero((scores >= floor) & (scores <= ceiling))
                fit = fit[_best(cell.ids[other[fit]], scores[fit], n)]
                yield pd.DataFrame({
                    "anchor_id": anchor.anchor_id, "anchor_tag": anchor.anchor_tag, "positive_id": p["id"],
                    "positive_tag": p["tag"], "positive_score": p["score"], "id": cell.ids[other[fit]],
                    "tag": cell.tags[other[fit]], "score": scores[fit]})

    return score


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90) -> DataFrame:
    """The best negatives of each anchor and positive whose score is ``least`` to ``most`` percent of the positive's.

    ``rows`` has id, label and v, an array of whole numbers; ``anchors`` some of its rows.
    """
    def tagged(table: DataFrame) -> DataFrame:
        return table.select("id", F.xxhash64("label", "v").alias("tag"), "label", "v").dropDuplicates(["id", "tag"])

    coded = stored(encode(tagged(rows)), "vector_codes")
    queries = stored(tagged(anchors).select(F.col("id").alias("anchor_id"), F.col("tag").alias("anchor_tag"), "label",
                                            F.col("v").alias("q")), "anchors")
    sizes = max(coded.count(), 1), max(queries.count(), 1)
    scored = "id bigint, tag bigint, score bigint"
    near = _top(_meet(coded, queries, *sizes, _positives(positives), f"anchor_id bigint, anchor_tag bigint, {scored}"),
                ANCHOR, positives)
    known = stored(queries.join(near.groupBy(*ANCHOR).agg(F.collect_list(F.struct("id", "tag", "score")).alias("positives")),
                                ANCHOR), "anchor_positives")
    found = _meet(coded, known, *sizes, _negatives(negatives, least, most),
                  f"anchor_id bigint, anchor_tag bigint, positive_id bigint, positive_tag bigint, positive_score bigint, {scored}")
    return _top(found, ANCHOR + ["positive_id", "positive_tag"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def whole_rows(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, v) of the usable rows of ``embeddings`` (vec_id, embedding, label), entries as whole numbers."""
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    return of_common_length(rows, "embedding").select(
        F.col("vec_id").alias("id"), F.col("label").cast("int").alias("label"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("v"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels are moved on by one first."""
    rows = whole_rows(read_table(spark, data_dir, "embeddings"))
    moved = rows.withColumn("label", F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives(moved, moved.where(F.col("id") % 100 == 0))
