"""Metrics, logistic regression, KS and chi-square drift against brute-force references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from lexiwatch.operators import logistic, metrics


def _counts(spark, tn, fp, fn, tp):
    return spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")


@pytest.mark.parametrize("cells,expect", [
    ((7825, 4675, 2767, 9733), (0.70232, 0.675527, 0.77864, 0.723428)),
    ((11088, 1412, 1261, 11239), (0.8931, 0.8884, 0.8991, 0.8937)),
    ((1, 0, 0, 1), (1.0, 1.0, 1.0, 1.0)),
    ((0, 1, 0, 1), (0.5, 0.5, 1.0, 2 / 3)),
    ((5, 0, 5, 0), (0.5, 0.0, 0.0, 0.0)),
])
def test_binary_metrics(spark, cells, expect):
    r = metrics.with_binary_metrics(_counts(spark, *cells)).first()
    for got, want in zip((r.accuracy, r.precision, r.recall, r.f1), expect):
        assert abs(got - want) < 5e-5


def test_confusion_matrix_has_zero_cells(spark):
    df = spark.createDataFrame([(1, 1), (1, 1)], "label int, prediction int")
    cells = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(spark, df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_classification_report_averages(spark):
    rep = {r["class"]: r for r in metrics.classification_report(_counts(spark, 3, 1, 2, 4)).collect()}
    assert rep["positive"].support == 6 and rep["negative"].support == 4
    assert abs(rep["accuracy"].f1 - 0.7) < 1e-12 and rep["accuracy"].precision is None
    assert abs(rep["macro avg"].precision - (0.8 + 0.6) / 2) < 1e-12
    assert abs(rep["weighted avg"].recall - (0.75 * 4 + 4 / 6 * 6) / 10) < 1e-12


def _newton(X, y):
    w = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ w))
        g = w + X.T @ (p - y)
        H = np.eye(len(w)) + X.T @ (X * (p * (1 - p))[:, None])
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-14:
            break
    return w


def test_logistic_matches_penalised_bias_optimum(spark):
    rng = np.random.default_rng(3)
    n, f = 60, 5
    X = rng.normal(size=(n, f)) * (rng.random((n, f)) < 0.6)
    y = (X @ rng.normal(size=f) + 0.3 * rng.normal(size=n) > 0).astype(float)
    feats = spark.createDataFrame([(i, j, float(X[i, j])) for i in range(n) for j in range(f) if X[i, j] != 0],
                                  "id long, term_id int, weight double")
    labels = spark.createDataFrame([(i, int(y[i])) for i in range(n)], "id long, label int")
    model = logistic.fit_logistic(spark, feats, labels, "id", "label", f)
    w = _newton(np.hstack([X, np.ones((n, 1))]), y)
    coef = dict(model.coefficients.collect())
    for j in range(f):
        assert abs(coef[j] - w[j]) < 1e-4
    assert abs(model.bias - w[f]) < 1e-4
    scores = logistic.linear_scores(feats, labels, "id", model.coefficients, model.bias, coef_rows=f)
    z = {r.id: r.margin for r in scores.collect()}
    assert abs(z[0] - (X[0] @ w[:f] + w[f])) < 1e-3


def _dense_ks(a, b):
    vals = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(np.sort(a), vals, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), vals, side="right") / len(b)
    return float(np.abs(fa - fb).max())


def _pvalue(d, n, m):
    lam = d * math.sqrt(n * m / (n + m))
    if lam < 0.2:
        return 1.0
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return min(max(2 * s, 0.0), 1.0)
