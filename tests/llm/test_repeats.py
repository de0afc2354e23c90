"""Repeated passages against brute force over every window. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest

from lexiwatch.llm import repeats

SCHEMA = "doc_id bigint, text string, start string, __text string, segment int"


def corpus():
    """Documents that share passages of many lengths, with different words around them."""
    rnd = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "délta", "\U0001f600", "x"]

    def some(n):
        return [rnd.choice(words) + str(rnd.randint(0, 40)) for _ in range(n)]

    shared = [some(n) for n in (11, 12, 13, 30, 80)]
    texts = []
    for _ in range(60):
        parts = some(rnd.randint(0, 9))
        for passage in rnd.sample(shared, rnd.randint(0, 3)):
            cut = rnd.randint(0, 3)
            parts += passage[cut:] + some(rnd.randint(0, 3))
        texts.append(rnd.choice([" ", "\t", " \n"]).join(parts))
    texts += ["one two " * 40, "one " * 60, "", " \n", None, " ".join(some(3000)), texts[0], "a b " * 5]
    rows = [(i, t, "clash", None, 1) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[4], None, "clash", None), (5, "another text under a used id", None, None, None)]


def brute_force(rows, window):
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    seen = Counter(tuple(w[i:i + window]) for _, w in texts for i in range(len(w) - window + 1))
    found = []
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(w.decode() for i, w in enumerate(words) if i not in gone)
        found.append((doc_id, len(words), len(gone), kept))
    return sorted(found, key=repr)


@pytest.mark.parametrize("window, crowd, block, heavy", [(12, 1000, 100_000, 16), (12, 2, 50, 1), (35, 1000, 300, 2)])
def test_spans_match_brute_force(spark, monkeypatch, window, crowd, block, heavy):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "HEAVY", heavy)
    monkeypatch.setattr(repeats, "BLOCK_WORDS", block)
    rows = corpus()
    got = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, window)


def test_query_returns_digests(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = repeats.unique_passages(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute_force(rows, 35)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_automaton_counts_substrings():
    texts = ["abcab", "bcabx", "cabcab"]
    automaton = repeats.SuffixAutomaton()
    for text in texts:
        automaton.add(list(text), 1)
    automaton.finish()
    every = Counter(t[i:j] for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1))
    for text in texts:
        want = [max((n for n in range(1, i + 2) if every[text[i + 1 - n:i + 1]] > 1), default=0) for i in range(len(text))]
        assert list(automaton.matching_statistics(list(text))) == want


def test_empty_table_and_short_window(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeats.without_repeats(docs).collect() == []
    with pytest.raises(ValueError):
        repeats.without_repeats(docs, 3)
