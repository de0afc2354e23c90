"""Cleaning, tokens, TF-IDF and sequence encoding on small rows with known results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig, clean_text, whitespace_tokens, word_tokens
from lexiwatch.operators import sequences as seq
from lexiwatch.operators import tfidf


def _clean(spark, values, config=None):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    rows = df.select("id", clean_text(F.col("t"), config).alias("c")).orderBy("id").collect()
    return [r.c for r in rows]


def test_cleaning_examples(spark):
    got = _clean(spark, ["  Some <b>HTML</b>\nText&nbsp; ", "  GREAT <b>Movie</b>!! ", " bad movie :( ",
                         " Hello!!! <b>WORLD</b> ", "&#65; &lt;b&gt; &amp;lt;", "&copy 2020 ok ?",
                         None, "   ", "a b c\u001fd​e", "ΟΔΟΣ"])
    assert got == ["some html text", "great movie!!", "bad movie :(", "hello!!! world", "A <b> &lt;",
                   "© 2020 ok?", None, "", "a b c d​e", "οδος"]


def test_cleaning_flags_off(spark):
    off = CleaningConfig(False, False, False, False)
    assert _clean(spark, ["Value&nbsp;Test"], off) == ["Value&nbsp;Test"]


def test_tokens(spark):
    df = spark.createDataFrame([("Film, film_x a b2 éé 1 ",), ("",), (None,)], "t string")
    rows = df.select(word_tokens("t").alias("w"), whitespace_tokens("t").alias("s")).collect()
    assert rows[0].w == ["Film", "film_x", "b2", "éé"]
    assert rows[0].s == ["Film,", "film_x", "a", "b2", "éé", "1"]
    assert rows[1].w == [] and rows[1].s == []
    assert rows[2].w is None


def test_tfidf_vocabulary_and_weights(spark):
    train = spark.createDataFrame([(1, "good movie"), (2, "bad film")], "id long, clean_text string")
    vocab = tfidf.fit_vocabulary(train, min_df=1, max_df=1.0)
    rows = vocab.orderBy("term_id").collect()
    assert [r.term for r in rows] == ["bad", "bad film", "film", "good", "good movie", "movie"]
    assert [r.term_id for r in rows] == list(range(6))
    assert all(abs(r.idf - (math.log(3 / 2) + 1)) < 1e-12 for r in rows)
    w = tfidf.transform(train, vocab, "id", vocab_rows=6).collect()
    assert len(w) == 6 and all(abs(r.weight - 1 / math.sqrt(3)) < 1e-12 for r in w)
    test = spark.createDataFrame([(3, "great acting"), (4, "poor script")], "id long, clean_text string")
    assert tfidf.transform(test, vocab, "id", vocab_rows=6).count() == 0


def test_tfidf_against_brute_force(spark):
    # Made-up documents with repeats, a one-word row, a null row and a case pair.
    docs = ["the film was good", "The film the film", "good", "bad bad movie", "film good movie",
            None, "x y", "movie the end the"]
    df = spark.createDataFrame(list(enumerate(docs)), "id long, clean_text string")
    vocab = tfidf.fit_vocabulary(df, min_df=2, max_df=0.95, max_features=5)
    got_vocab = {r.term: (r.term_id, r.doc_freq, r.term_count, r.idf) for r in vocab.collect()}

    import re
    toks = {i: re.findall(r"[^\W]{2,}", d) if d else None for i, d in enumerate(docs)}
    terms = {i: (t + [a + " " + b for a, b in zip(t, t[1:])]) for i, t in toks.items() if t is not None}
    n = len(terms)
    dfreq = Counter(x for ts in terms.values() for x in set(ts))
    tcount = Counter(x for ts in terms.values() for x in ts)
    kept = [x for x in dfreq if 2 <= dfreq[x] <= 0.95 * n]
    kept = sorted(kept, key=lambda x: (-tcount[x], x))[:5]
    expect = {x: (i, dfreq[x], tcount[x], math.log((1 + n) / (1 + dfreq[x])) + 1)
              for i, x in enumerate(sorted(kept))}
    assert got_vocab.keys() == expect.keys()
    for k, v in expect.items():
        assert got_vocab[k][:3] == v[:3] and abs(got_vocab[k][3] - v[3]) < 1e-12

    weights = {(r.id, r.term_id): r.weight for r in tfidf.transform(df, vocab, "id", vocab_rows=5).collect()}
    for i, ts in terms.items():
        raw = {expect[x][0]: c * expect[x][3] for x, c in Counter(ts).items() if x in expect}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            assert abs(weights[(i, t)] - v / norm) < 1e-12
    assert sum(1 for k in weights if k[0] == 5) == 0


def test_empty_vocabulary_fails(spark):
    df = spark.createDataFrame([(1, "alpha"), (2, "beta")], "id long, clean_text string")
    with pytest.raises(tfidf.EmptyVocabularyError):
        tfidf.require_vocabulary(tfidf.fit_vocabulary(df, min_df=2))


def test_token_vocabulary_min_freq_and_ties(spark):
    df = spark.createDataFrame([(1, "alpha beta beta"), (2, "gamma gamma gamma")], "id long, t string")
    v = {r.token: (r.token_id, r.freq) for r in seq.token_vocabulary(df, "id", "t", min_freq=2).collect()}
    assert v == {"<PAD>": (0, 0), "<UNK>": (1, 0), "gamma": (2, 3), "beta": (3, 2)}
    ties = spark.createDataFrame([(2, "b a"), (1, "c a"), (3, "<UNK> d")], "id long, t string")
    v = {r.token: r.token_id for r in seq.token_vocabulary(ties, "id", "t", n_buckets=2).collect()}
    assert v == {"<PAD>": 0, "<UNK>": 1, "a": 2, "c": 3, "b": 4, "d": 5}


def test_encode_sequences(spark):
    train = spark.createDataFrame([(1, "hello spam"), (2, "not spam")], "id long, t string")
    vocab = seq.token_vocabulary(train, "id", "t")
    ids = {r.token: r.token_id for r in vocab.collect()}
    assert ids["spam"] == 2 and ids["hello"] == 3 and ids["not"] == 4
    docs = spark.createDataFrame([(1, "hello spam"), (2, "not spam"), (3, "hello"), (4, None), (5, "x y z w v")],
                                 "id long, t string")
    enc = {r.id: r.input_ids for r in seq.encode_sequences(docs, "id", "t", vocab, max_len=4).collect()}
    assert enc == {1: [3, 2, 0, 0], 2: [4, 2, 0, 0], 3: [3, 0, 0, 0], 4: [0, 0, 0, 0], 5: [1, 1, 1, 1]}
