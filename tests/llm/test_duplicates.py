"""Exact and near duplicates against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from lexiwatch.llm import exact_dedup, simhash
from lexiwatch.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, kept string"


def odd_rows():
    rnd = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "x", "\U0001f600"]
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 4))), "s", "clash") for i in range(60)]
    rows += [(100 + i, "one  two\tthree" + " " * i, None, None) for i in range(5)]
    return rows + [(200, None, None, None), (201, "", "s", None), (202, " \n", "s", None), (None, "one two three", "s", None),
                   (3, rows[3][1], "s", "clash"), (300, "long " * 3000, "s", None), (301, "long " * 3000, "s", None)]


def test_exact_copies_match_brute_force(spark):
    rows = odd_rows()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    want = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0]))[0]
        want += [(m[0], keep, len(members), hashlib.sha256(content.encode()).hexdigest()) for m in members]
    found = exact_dedup.find_copies(spark.createDataFrame(rows, DOCS), salts=3).cache()
    got = [tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "digest").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert found.where("kept").count() == len(groups)


def test_one_row_per_text_keeps_columns(spark):
    docs = spark.createDataFrame(odd_rows(), DOCS)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == exact_dedup.find_copies(docs).select("digest").distinct().count()
    assert left.exceptAll(docs).count() == 0


def test_fingerprint_of_shingles():
    text = "The Cat sat\ton the mat, the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 3) % 2 ** 64 == want
    assert simhash.simhash("ÉA b", 3) % 2 ** 64 == xxhash.xxh64_intdigest("Éa b", 42)
    assert simhash.simhash(" \n", 3) == 0


def test_hash_agrees_with_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("éa b"))).first()[0] == simhash.simhash("éa b", 3)


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_links_connect_what_brute_force_connects(spark):
    rnd = random.Random(1)
    prints = {0, -1, 1, 7, -2 ** 63}
    for _ in range(12):
        value = rnd.getrandbits(64)
        for _ in range(12):  # chains of small steps, and isolated values
            value ^= sum(1 << b for b in rnd.sample(range(64), rnd.choice((1, 2, 2, 3))))
            prints.add(value - 2 ** 64 if value >= 2 ** 63 else value)
    want = roots(prints, [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2])
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print bigint"))
    assert roots(prints, [tuple(r) for r in links.collect()]) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(205, 203), (203, 204), (7, 7)]
    found = connected_components(spark.createDataFrame([x for x in links if x[0] != x[1]], "a bigint, b bigint"))
    nodes = {n for x in links for n in x}
    assert {r.node: r.component for r in found.collect()} == roots(nodes, links)


def test_near_copies_share_a_component(spark):
    base = " ".join(f"word{i}" for i in range(2000))
    rows = [(5, base, "a", None), (2, base, "a", None), (9, base + " more", "b", None), (4, "other text entirely here", None, None),
            (7, None, None, None), (None, "", None, None), (2, base, "a", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, 2), (2, 2), (9, 2), (4, 4), (7, 7), (None, 7)}
    left = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 7] and left.columns == docs.columns


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.without_copies(docs).count() == 0
    assert simhash.without_near_duplicates(docs).count() == 0
