"""Mixing, tokens, URLs, toxicity and the whole pipeline on small made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from lexiwatch.llm import byte_bpe, source_mix, toxicity, url_filter

DOCS = "doc_id bigint, text string, lang string, source string, target string"


def test_targets_share_the_excess(spark):
    sizes = {"a": 100, "b": 5000, "c": 40, "é": 700, None: 300}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
    got = {r.source: r.target for r in source_mix.source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
    weights, budget, want = dict(zip(sizes, (3, 1, 2, 3, 1))), 1.5 * sum(sizes.values()), {}
    while left := {s: w for s, w in weights.items() if s not in want}:
        level = (budget - sum(want.values())) / sum(left.values())
        full = {s: 2 * sizes[s] for s in left if 2 * sizes[s] <= level * left[s]}
        want |= full or {s: level * w for s, w in left.items()}
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_mix_comes_near_its_targets(spark):
    rnd = random.Random(7)
    rows = [(i, "w " * rnd.randint(0, 40), None, rnd.choice(["big", "big", "big", "small", None]), "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None), (1, rows[1][1], None, rows[1][3], None)], DOCS)
    sizes, plan = source_mix.plan_mix(docs)
    taken = (sizes.join(plan, sizes.source.eqNullSafe(plan.source)).groupBy(plan.source)
             .agg(F.sum(F.col("size") * source_mix.times_taken()).alias("taken"), F.first("target").alias("target")).collect())
    assert len(taken) == 3 and all(abs(r.taken - r.target) <= 40 for r in taken)
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(source_mix.word_count())).first()[0] == sum(r.taken for r in taken)
    assert source_mix.mixed_documents(docs.limit(0)).count() == 0


def test_tokens_equal_the_reference_encoder(spark):
    ranks = byte_bpe.read_ranks()
    known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=known, special_tokens={})
    rnd = random.Random(8)
    parts = [" ", "  ", "\n", "\t", "the", "Thing", "'s", "'ll", "123", "²", "é", "日本", "\U0001f600", "\x1c", "\x85", "\xa0", "aaaaaaa", "...", "<|endoftext|>", "_"]
    texts = [None, "", " ", " a", "hello " * 5000] + ["".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    for r in byte_bpe.encoded_documents(docs).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoder.encode_ordinary(text), repr(text)
        assert r.decoded == text.encode() and r.n_tokens * 4 == len(r.ids)


def plain_verdict(url, tiers):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    for stop in "#?":
        rest = rest.split(stop)[0]
    host, slash, path = rest.partition("/")
    host, path = host.lower(), slash + path
    for rules in tiers:
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        if fits:
            return max(fits)[1:]
    return None


def test_url_rules_match_plain_search(spark):
    rnd = random.Random(9)
    parts = ["http", "://", "example.org", "Example.ORG", "a.", "com", "org", "/", "/es/", "/en/1", "/fr/", "/de/x", "?", "#", ".", "casino-win.example.com"]
    urls = [None, "", "://", "x://org", "https://" + "a." * 200 + "org/"] + ["http://" * (i % 4 > 0) + "".join(rnd.choices(parts, k=4)) for i in range(600)]
    tiers = [url_filter.SITE_RULES, url_filter.SPAM_HOSTS]
    rules = url_filter.rule_table(spark, *tiers)
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert {u: v for u in set(urls) if (v := plain_verdict(u, tiers))} == found


def test_toxic_documents_held_out(spark):
    rnd = random.Random(10)
    clean = ["".join(rnd.choices("abcdefg", k=5)) for _ in range(200)]

    def text(bad):
        ws = rnd.choices(clean, k=60)
        return " ".join(ws + rnd.choices(["idiot", "trash", "qwzzes", "qwzzing", "Qwzzed"], k=3) if bad else ws)

    rows = [(i, text(i % 5 == 0), None, None, None) for i in range(600)] + [(1000, None, None, None, None), (1001, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None)], "doc_id bigint, toxic int")
    found = toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()
    assert {r.doc_id for r in found if r.is_toxic} == {i for i in range(600) if i % 5 == 0} and len(found) == 602
    assert toxicity.train(docs, labels.limit(0)) is None
    assert not any(r.is_toxic for r in toxicity.score_documents(docs, None).collect())


def test_pipeline_passes_documents_on(spark, tmp_path):
    rnd = random.Random(11)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(500)]
    rows = [(i, " ".join(rnd.choices(vocabulary, k=150)), "en", f"s{i % 3}", None) for i in range(60)]
    rows += [(100, rows[0][1] + " ", "en", "s0", None), (101, "short", None, None, None), (102, None, None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left.append({r.doc_id for r in docs.collect()})
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert left[0] == {*range(60), 100} and left[1] == {*range(1, 60), 100} and left[2] == left[1]
    result = corpus_pipeline.run(spark, str(tmp_path))
    digests = {r.doc_id: r.decoded_sha256 for r in result.collect()}
    assert digests == {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in docs.collect()} and set(digests) == left[3]
