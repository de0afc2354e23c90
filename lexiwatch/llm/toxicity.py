"""Toxicity by classifier chains.

Categories are predicted one after another, each by a linear model that also sees the
probabilities of the categories before it. In training those come from models that did
not see the document (out-of-fold predictions), so later models learn how far to trust
them. Features are the presence of words and word beginnings, which also catches
inflected forms; they are chosen on labelled documents by how well they tell classes apart.

The models are fitted on at most ``max_rows`` labelled documents, drawn by hash, and then
applied to the whole text of every document. Null and empty texts have no features and
get the probability of a featureless text. Without labels of both classes nothing is
called toxic. Documents with several labels count once for each.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, stored, text_or_empty
from lexiwatch.sources.tables import read_table

#: Words that make a toxic document one of a kind; the last category is the label itself.
CATEGORY_WORDS = {
    "insult": ("clown", "idiot", "loser", "moron", "scum", "stupid"),
    "contempt": ("disgusting", "pathetic", "trash", "worthless"),
}
BEGINNINGS = (4, 5, 6)
WORDS = re.compile(r"[^\W_]+")
FOLDS = 3
#: Terms below this chi-square value could well be spread by chance (p > 0.0001).
CHANCE = 15.1


def terms(text: str) -> set[str]:
    """Distinct lower-case words (as ``=word``) and word beginnings of a text."""
    words = set(WORDS.findall(text.lower()))
    return {"=" + w for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in BEGINNINGS))


def term_array(text: Column) -> Column:
    @F.arrow_udf("array<string>")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms(t.as_py() or "")) for t in texts], pa.list_(pa.string()))

    return of(text)


def select_terms(labelled: DataFrame, most: int) -> list[str]:
    """The ``most`` terms whose presence speaks most for a toxic document.

    ``labelled`` has terms and toxic. Terms are ranked by the chi-square statistic of
    their presence against the label; they must be in at least three documents, and more
    often in toxic ones.
    """
    size = labelled.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).first()
    if not size.n or not size.t or size.t == size.n:
        return []
    counts = labelled.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("toxic").cast("double").alias("t")).where("n >= 3")
    share = size.t / size.n
    chi2 = F.pow(F.col("t") - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
    telling = counts.where((F.col("t") > F.col("n") * share) & (chi2 > CHANCE)).orderBy(chi2.desc(), "term")
    return [r.term for r in telling.limit(most).collect()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """L2 logistic regression by accelerated gradient steps; the last column of ``x`` is 1."""
    rate = 4 / (np.square(x).sum(axis=1).max() + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        gradient = x.T @ (_sigmoid(x @ ahead) - y) / len(y) + penalty * ahead
        moved = ahead - rate * gradient
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass
class Chain:
    """Fitted models: the terms, weights per category, and the threshold of the last one."""
    terms: list[str]
    weights: dict[str, np.ndarray]
    threshold: float

    def predict(self, present: np.ndarray) -> np.ndarray:
        """Probabilities (rows, categories) from presence of terms (rows, terms)."""
        x, found = present, []
        for weights in self.weights.values():
            found.append(_sigmoid(x @ weights[:-1] + weights[-1]))
            x = np.column_stack([x, found[-1]])
        return np.column_stack(found)


def fit_chain(present: np.ndarray, labels: dict[str, np.ndarray], names: list[str]) -> Chain:
    """Fit the categories of ``labels`` in order; rows are dealt to folds by position."""
    fold = np.arange(len(present)) % FOLDS
    x, one, weights = present.astype(float), np.ones((len(present), 1)), {}
    for name, y in labels.items():
        full = np.hstack([x, one])
        unseen = np.empty(len(y))
        for k in range(FOLDS):
            unseen[fold == k] = _sigmoid(full[fold == k] @ fit_linear(full[fold != k], y[fold != k]))
        weights[name] = fit_linear(full, y)
        x = np.column_stack([x, unseen])
    # the threshold with the best F1 on unseen documents, in the middle of its gap
    order = np.argsort(-unseen, kind="stable")
    hits, score = np.cumsum(y[order]), unseen[order]
    f1 = np.where(np.append(score[1:] < score[:-1], True), 2 * hits / (np.arange(1, len(y) + 1) + y.sum()), 0)
    best = int(np.argmax(f1))
    below = score[best + 1] if best + 1 < len(score) else 0.0
    return Chain(names, weights, float((score[best] + below) / 2))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 300) -> Chain | None:
    """Fit the chain on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1)."""
    drawn = (labels.where("toxic in (0, 1)").select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    # at most max_rows ids are sent out, so that no text has to move to its label
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = stored(known.select("toxic", term_array(text_or_empty()).alias("terms")), "toxicity_sample")
    names = select_terms(sample, max_terms)
    if not names:
        return None
    lists = {name: F.arrays_overlap("terms", F.array(*[F.lit("=" + w) for w in words])).cast("int") * F.col("toxic")
             for name, words in CATEGORY_WORDS.items()}
    rows = sample.select("toxic", F.array_intersect("terms", F.array(*map(F.lit, names))).alias("terms"),
                         *[c.alias(n) for n, c in lists.items()]).toPandas()
    at = {t: i for i, t in enumerate(names)}
    present = np.zeros((len(rows), len(names)))
    for i, found in enumerate(rows["terms"]):
        present[i, [at[t] for t in found]] = 1
    targets = {n: rows[n].to_numpy(float) for n in [*CATEGORY_WORDS, "toxic"]}
    return fit_chain(present, targets, names)


def category_scores(text: Column, chain: Chain) -> Column:
    """Struct with one probability for each category."""
    kind = pa.struct([(n, pa.float64()) for n in chain.weights])
    at = {t: i for i, t in enumerate(chain.terms)}

    @F.arrow_udf("struct<" + ",".join(f"{n}: double" for n in chain.weights) + ">")
    def score(texts: pa.Array) -> pa.Array:
        present = np.zeros((len(texts), len(at)))
        for i, text in enumerate(texts):
            present[i, [at[t] for t in terms(text.as_py() or "") & at.keys()]] = 1
        found = chain.predict(present)
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(found.shape[1])], fields=list(kind))

    return score(text)


def score_documents(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """(doc_id, a probability per category, is_toxic) for every row of ``docs``."""
    if chain is None:
        return docs.select("doc_id", *[F.lit(0.0).alias(f"p_{n}") for n in [*CATEGORY_WORDS, "toxic"]],
                           F.lit(False).alias("is_toxic"))
    found = docs.select("doc_id", category_scores(text_or_empty(), chain).alias("p"))
    return found.select("doc_id", *[F.col(f"p.{n}").alias(f"p_{n}") for n in chain.weights],
                        (F.col("p.toxic") >= chain.threshold).alias("is_toxic"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity probabilities and verdict of every document."""
    docs = documents(spark, data_dir)
    return score_documents(docs, train(docs, read_table(spark, data_dir, "labels")))
