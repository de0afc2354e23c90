"""Whitening and hard negatives against dense computation. All vectors are drawn for the tests."""

import numpy as np
import pytest

from lexiwatch.llm import hard_negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, n string"


def table(size=12, n=400):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(4, size))
    labels = rnd.integers(0, 4, n)
    vectors = (centres[labels] + rnd.normal(size=(n, size))).round(1) * np.linspace(0.3, 2, size)
    rows = [(i, v.tolist(), int(k), "clash", None) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(n + i, rows[5][1], 1, None, None) for i in range(30)] + [rows[100]]
    bad = [None, [], [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] * size, [1.0] * (size + 1)]
    return rows, [(1000 + i, v, 1, None, None) for i, v in enumerate(bad)] + [(1100, rows[0][1], None, None, None)]


def test_whitening_matches_dense_eigenvectors(spark, tmp_path):
    good, bad = table(20)
    spark.createDataFrame(good + bad, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert list(got.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = sorted(good + [bad[-1]], key=lambda r: r[0])  # without a label it still has coordinates
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = got.sort_values(["vec_id", "component"], kind="stable")
    whitened = got.pivot_table(index="vec_id", columns="component", values="whitened").to_numpy()
    once = np.unique([r[0] for r in rows], return_index=True)[1]
    assert len(got) == 16 * len(rows)
    assert np.allclose(np.abs(whitened), np.abs(want[once]), atol=1e-8)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert got.drop_duplicates("vec_id").deviation.tolist() == deviation[once].tolist()
    assert np.allclose(got.explained[got.component == 1], values[-1] / values.sum())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}


def test_whitening_leaves_out_directions_without_variance(spark):
    rows = [(i, [i % 7, 2 * (i % 7), 5, i % 3]) for i in range(50)]
    frame = spark.createDataFrame(rows, "vec_id bigint, x array<bigint>")
    got = whitening.whiten(frame).toPandas()
    assert set(got.component) == {1, 2} and got.identity_error.max() < 1e-6
    assert whitening.whiten(frame.limit(1)).count() == 0
    assert whitening.whiten(frame.where("false")).count() == 0


def test_deviation_beyond_floats():
    fit = whitening.Whitening(10 ** 8, np.array([10 ** 14 + 7, 3]), None, None, 1.0)
    x = np.array([[10 ** 6 + 21, 5], [10 ** 6 + 40, 0]])
    exact = [sum((fit.n * int(c) - int(s)) ** 2 for c, s in zip(row, fit.sums)) for row in x]
    assert whitening._deviation(x, fit).tolist() == [v if v < 2 ** 63 else None for v in exact]


def dense_negatives(rows):
    unique = {(r[0], r[2], tuple(r[1])) for r in rows}
    ids, labels, vectors = (np.array(c) for c in zip(*sorted(unique)))
    labels = np.where(ids % 7 == 0, (labels + 1) % 10, labels)
    v = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    found = []
    for a in np.flatnonzero(ids % 100 == 0):
        scores = v @ v[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found += [(ids[a], ids[p], r + 1, ids[j], scores[p], scores[j]) for r, j in enumerate(fit[:10])]
    return sorted(found)


@pytest.mark.parametrize("rows_a_block, anchors_a_block", [(8192, 1024), (90, 2)])
def test_negatives_match_dense_search(spark, tmp_path, monkeypatch, rows_a_block, anchors_a_block):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", rows_a_block)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", anchors_a_block)
    good, bad = table(70)
    spark.createDataFrame(good + bad, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = hard_negatives.mined_negatives(spark, str(tmp_path))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == dense_negatives(good)


def test_bounds_hold_and_settle_short_rows():
    rnd = np.random.default_rng(1)
    rows = np.concatenate([rnd.normal(size=(500, 64)), rnd.normal(size=(500, 64)) * 0.01, np.zeros((1, 64))]) * 100
    turned = hard_negatives._rotated(rows)
    codes = hard_negatives._packed(turned > 0)
    alignment, length = np.abs(turned).sum(axis=1) / 8, np.linalg.norm(turned, axis=1)
    for a in range(0, 20):
        low, high = hard_negatives.score_bounds(turned[a], codes, alignment, length)
        exact = rows @ rows[a]
        assert (low <= exact).all() and (exact <= high).all()
        assert (high < low[a])[500:].all()  # short rows are settled without their scores


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows = hard_negatives.whole_rows(empty)
    assert hard_negatives.hard_negatives(rows, rows).count() == 0
    assert whitening.whiten(whitening.whole_vectors(empty)).count() == 0
