"""Term weights and scores computed inside the row, against the join over exploded terms."""

import math

from pyspark.sql import functions as F

from lexiwatch.operators import logistic, tfidf

TEXTS = ["good film good plot", "plot of good film", "bad film", "good", "", None, "unknown words only", "film good film good film"]


def _docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, clean_text string").repartition(2)


def test_same_weights_as_the_join(spark):
    docs = _docs(spark)
    for ngrams in ((1, 2), (2, 2), (1, 3)):
        vocab = tfidf.fit_vocabulary(docs, ngram_range=ngrams, min_df=2, max_df=1.0).cache()
        joined = {(r.id, r.term_id): r.weight for r in tfidf.transform(docs, vocab, "id", ngram_range=ngrams).collect()}
        inside = {(r.id, r.term_id): r.weight
                  for r in tfidf.transform(docs, vocab, "id", ngram_range=ngrams, vocab_rows=vocab.count()).collect()}
        assert joined and inside == joined


def test_terms_never_span_rows(spark):
    vocab = spark.createDataFrame([("ab cd", 0, 1.0)], "term string, term_id int, idf double")
    docs = spark.createDataFrame([(0, "xx ab"), (1, "cd ab"), (2, "ab cd")], "id int, clean_text string").coalesce(1)
    assert [tuple(r) for r in tfidf.transform(docs, vocab, "id", vocab_rows=1).collect()] == [(2, 0, 1.0)]


def test_scores_need_no_shuffle(spark):
    docs = _docs(spark)
    vocab = tfidf.fit_vocabulary(docs, ngram_range=(1, 1), min_df=2, max_df=1.0).cache()
    coefficients = vocab.select("term_id", (F.col("term_id") + 0.5).alias("coef"))
    rows = tfidf.vectors(docs, vocab, "id", vocab.count()).select(
        "id", logistic.row_margins(F.col("vector"), coefficients, -1.0, vocab.count()).alias("margin"))
    found = {r.id: r.margin for r in rows.collect()}
    ids = {r.term: r.term_id for r in vocab.collect()}
    assert found[3] == ids["good"] + 0.5 - 1 and found[4] == found[5] == found[6] == -1.0
    idf = {r.term: r.idf for r in vocab.collect()}
    film, good = 3 * idf["film"], 2 * idf["good"]
    expected = (film * (ids["film"] + 0.5) + good * (ids["good"] + 0.5)) / math.hypot(film, good) - 1
    assert abs(found[7] - expected) < 1e-12
    plan = tfidf.vectors(spark.range(5).select("id", F.lit("good film").alias("clean_text")), vocab, "id", vocab.count())
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_large_vocabularies_give_the_same_vectors(spark, monkeypatch):
    docs = _docs(spark)
    vocab = tfidf.fit_vocabulary(docs, min_df=1, max_df=1.0).cache()
    rows = lambda: sorted((r.id, r.vector) for r in tfidf.vectors(docs, vocab, "id", vocab.count()).collect())
    inside = rows()
    monkeypatch.setattr(tfidf, "IN_ROW_TERMS", 0)
    assert rows() == inside and len(inside) == len(TEXTS)


def test_weights_do_not_depend_on_rows_weighted_at_once(spark, monkeypatch):
    vocab = spark.createDataFrame([("good", 0, 1.0), ("film", 1, 2.0)], "term string, term_id int, idf double")
    docs = spark.range(0, 7, 1, 1).select("id", F.when(F.col("id") % 3 > 0, F.repeat(F.lit("good film "), F.col("id").cast("int"))).alias("clean_text"))
    weighted = lambda: tfidf.vectors(docs, vocab, "id", 2).orderBy("id").collect()
    whole = weighted()
    monkeypatch.setattr(tfidf, "ROWS_AT_ONCE", 2)
    assert weighted() == whole and len(whole) == 7
