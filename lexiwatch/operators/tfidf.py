"""Sparse TF-IDF: vocabulary fit and transform as DataFrame operations.

Features are kept in long form ``(key, term_id, weight)``; nothing is densified.

Fit: one pass that explodes each document's terms once, tagging the first
occurrence of each distinct term in the document (found on the sorted term
array), then a single ``groupBy(term)`` whose map-side partial aggregation
absorbs the skew of very frequent terms. The kept vocabulary is at most
``max_features`` rows, which is what makes broadcasting it safe.

Transform: each document's terms are looked up, counted and L2-normalised inside
its own row, so nothing is shuffled. The vocabulary goes to the tasks as a prefix
tree in sorted arrays. Vocabularies above ``IN_ROW_TERMS`` rows, which only an
unlimited fit can give, are joined to the exploded terms instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiwatch.functions.text import with_terms, word_tokens

# Vocabularies up to this many rows (some 10 MB) are sent to every task whole.
IN_ROW_TERMS = 200_000
# Those up to this many rows are broadcast to a join.
BROADCAST_VOCAB_ROWS = 2_000_000

# Rows weighted at once: the arrays over their words take some 100 bytes a word.
ROWS_AT_ONCE = 500

VECTOR = "array<struct<term_id:int,weight:double>>"


class EmptyVocabularyError(ValueError):
    pass


def _df_bound(value, n_docs: int) -> float:
    """An integer bound is a document count, a float one a fraction of documents."""
    if isinstance(value, float):
        return value * n_docs
    return float(value)


def term_statistics(docs: DataFrame, text_col: str,
                    ngram_range: tuple[int, int] = (1, 2)) -> DataFrame:
    """Per term: ``doc_freq`` (documents containing it) and ``term_count`` (occurrences).

    Each document's terms are sorted once; an element differing from its
    predecessor is the first occurrence of that term in the document, so one
    explode yields both counts.
    """
    s = "__sorted"
    sorted_docs = with_terms(docs.where(F.col(text_col).isNotNull()).select(text_col),
                             text_col, "__terms", ngram_range).select(
        F.array_sort("__terms").alias(s))
    tagged = F.transform(
        F.col(s),
        lambda t, i: F.struct(t.alias("term"),
                              F.when(i == 0, F.lit(1))
                              .when(t == F.get(F.col(s), i - 1), F.lit(0))
                              .otherwise(F.lit(1)).alias("first")))
    occurrences = sorted_docs.select(F.inline(tagged))
    return occurrences.groupBy("term").agg(
        F.sum("first").cast("bigint").alias("doc_freq"),
        F.count(F.lit(1)).cast("bigint").alias("term_count"))


def fit_vocabulary(docs: DataFrame, text_col: str = "clean_text",
                   ngram_range: tuple[int, int] = (1, 2), min_df=2, max_df=0.95,
                   max_features: int | None = 10_000) -> DataFrame:
    """Fit the vocabulary on ``docs`` (training rows only).

    Keeps terms with ``min_df <= doc_freq <= max_df`` (int: count, float:
    fraction), then the ``max_features`` with the largest ``term_count`` (ties by
    term in code-point order). Ids number the kept terms in code-point order.
    idf = ln((1 + N) / (1 + doc_freq)) + 1. Columns: term, term_id, doc_freq,
    term_count, idf.
    """
    n_docs = docs.where(F.col(text_col).isNotNull()).count()
    lo, hi = _df_bound(min_df, n_docs), _df_bound(max_df, n_docs)
    stats = term_statistics(docs, text_col, ngram_range)
    kept = stats.where((F.col("doc_freq") >= F.lit(lo)) & (F.col("doc_freq") <= F.lit(hi)))
    if max_features is not None:
        # Top-k plans as a per-partition top-k and one small merge.
        kept = kept.orderBy(F.desc("term_count"), F.asc("term")).limit(max_features)
    # Ids by code-point order: the kept table is bounded by max_features, and
    # Spark compares strings by UTF-8 bytes, which is code-point order.
    ids = Window.orderBy("term") if max_features is not None else None
    if ids is not None:
        vocab = kept.withColumn("term_id", (F.row_number().over(ids) - 1).cast("int"))
    else:
        vocab = _dense_ids(kept)
    vocab = vocab.withColumn(
        "idf", F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0))
    vocab = vocab.select("term", "term_id", "doc_freq", "term_count", "idf")
    return vocab


def _dense_ids(kept: DataFrame) -> DataFrame:
    """Consecutive ids in term order without a single-partition window."""
    from lexiwatch.operators.ranking import running_totals
    bucket = F.conv(F.hex(F.substring(F.col("term"), 1, 1)), 16, 10).cast("int")
    out = running_totals(kept, part=[], order=[F.col("term")], bucket=bucket, ordinal="__id")
    return out.withColumn("term_id", (F.col("__id") - 1).cast("int")).drop("__id")


def require_vocabulary(vocab: DataFrame) -> int:
    """Vocabulary size; an empty vocabulary is an error."""
    size = vocab.count()
    if size == 0:
        raise EmptyVocabularyError("the fitted vocabulary is empty: no term passes the document-frequency bounds")
    return size


class TermTree:
    """A vocabulary as a prefix tree of words, followed for all tokens of a batch at once."""

    def __init__(self, terms: list[tuple[str, int, float]]):
        paths = [(term.split(" "), term_id) for term, term_id, _ in terms]
        self.words = pa.array(sorted({w for path, _ in paths for w in path}), pa.string())
        number = {w: i for i, w in enumerate(self.words.to_pylist())}
        self.depth = max((len(path) for path, _ in paths), default=0)
        children: dict[tuple[int, int], int] = {}
        ends = {}
        for path, term_id in paths:
            node = 0
            for w in path:
                node = children.setdefault((node, number[w]), len(children) + 1)
            ends[node] = term_id
        keys = np.array([node * len(number) + w for node, w in children], np.int64)
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], np.array(list(children.values()), np.int64)[order]
        self.term = np.full(len(children) + 1, -1, np.int64)
        self.term[list(ends)] = list(ends.values())
        self.idf = np.zeros(max((term_id for _, term_id, _ in terms), default=-1) + 1)
        for _, term_id, idf in terms:
            self.idf[term_id] = idf

    def found(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """(row, term id) of every place where a term of the vocabulary stands."""
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(tokens)), lengths)
        word = pc.fill_null(pc.index_in(tokens.flatten(), value_set=self.words), -1).to_numpy(zero_copy_only=False)
        at, node = np.arange(len(row)), np.zeros(len(row), np.int64)
        rows, terms = [row[:0]], [self.term[:0]]
        for ahead in range(self.depth):
            inside = at + ahead < len(row)
            at, node = at[inside], node[inside]
            follows = (row[at + ahead] == row[at]) & (word[at + ahead] >= 0)
            at, node = at[follows], node[follows]
            key = node * len(self.words) + word[at + ahead]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[slot] == key
            at, node = at[known], self.nodes[slot[known]]
            ends = self.term[node] >= 0
            rows.append(row[at[ends]])
            terms.append(self.term[node[ends]])
        return np.concatenate(rows), np.concatenate(terms)

    def weigh(self, tokens: pa.ListArray) -> pa.ListArray:
        """Normalised TF-IDF weights of each row, by term id."""
        row, term = self.found(tokens)
        width = max(len(self.idf), 1)
        place, tf = np.unique(row * width + term, return_counts=True)
        row, term = place // width, place % width
        raw = tf * self.idf[term]
        # bincount adds in term order: equal texts get equal weights to the last bit
        norm = np.sqrt(np.bincount(row, raw * raw, len(tokens)))
        entries = pa.StructArray.from_arrays([pa.array(term, pa.int32()), pa.array(raw / norm[row])], ["term_id", "weight"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(tokens) + 1)), pa.int32()), entries)


def row_weights(tokens: Column, vocab: DataFrame) -> Column:
    """Weights of a token array's terms as ``VECTOR``; null or unknown tokens give an empty one."""
    tree = TermTree([tuple(r) for r in vocab.select("term", "term_id", "idf").collect()])

    def weights(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([tree.weigh(batch.slice(at, ROWS_AT_ONCE)) for at in range(0, max(len(batch), 1), ROWS_AT_ONCE)])

    return F.arrow_udf(weights, VECTOR)(tokens)


def vectors(docs: DataFrame, vocab: DataFrame, key_col: str, vocab_rows: int, text_col: str = "clean_text",
            ngram_range: tuple[int, int] = (1, 2)) -> DataFrame:
    """``docs`` with a column ``vector`` of TF-IDF weights in place of the text, one row for each row.

    A null text or one without known terms has an empty vector. ``key_col`` must tell rows apart where the
    vocabulary is too large to be sent to every task: weights are then joined to their rows.
    """
    if vocab_rows <= IN_ROW_TERMS:
        return docs.withColumn("vector", row_weights(word_tokens(F.col(text_col)), vocab)).drop(text_col)
    entries = transform(docs, vocab, key_col, text_col, ngram_range, vocab_rows).groupBy(key_col).agg(
        F.array_sort(F.collect_list(F.struct("term_id", "weight"))).cast(VECTOR).alias("vector"))
    return docs.drop(text_col).join(entries, key_col, "left").withColumn(
        "vector", F.coalesce("vector", F.array().cast(VECTOR)))


def transform(docs: DataFrame, vocab: DataFrame, key_col: str, text_col: str = "clean_text",
              ngram_range: tuple[int, int] = (1, 2), vocab_rows: int | None = None) -> DataFrame:
    """Normalised TF-IDF weights ``(key, term_id, weight)`` of every document.

    Unknown terms are dropped; documents with null text or no known term have no rows.
    """
    if vocab_rows is not None and vocab_rows <= IN_ROW_TERMS:
        return vectors(docs.select(key_col, text_col), vocab, key_col, vocab_rows, text_col).select(key_col, F.inline("vector"))
    terms = with_terms(docs.where(F.col(text_col).isNotNull()).select(key_col, text_col),
                       text_col, "__terms", ngram_range).select(
        F.col(key_col), F.explode("__terms").alias("term"))
    v = vocab.select("term", "term_id", "idf")
    if vocab_rows is not None and vocab_rows <= BROADCAST_VOCAB_ROWS:
        v = F.broadcast(v)
    known = terms.join(v, on="term", how="inner").select(key_col, "term_id", "idf")
    counts = (known.repartition(key_col)
              .groupBy(key_col, "term_id", "idf").agg(F.count(F.lit(1)).alias("tf")))
    raw = F.col("tf") * F.col("idf")
    # summed in term order: equal texts get equal weights to the last bit
    whole = Window.partitionBy(key_col).orderBy("term_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    norm = F.sqrt(F.sum(raw * raw).over(whole))
    return counts.select(F.col(key_col), F.col("term_id"), (raw / norm).alias("weight"))
