"""Quality, licence, secret and personal-data rules against plain Python. Every credential,
address and number below is made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lexiwatch.llm import license_scan, personal_data, quality_rules, secret_scan
from lexiwatch.llm.automaton import Scanner, compile_rules

DOCS = "doc_id bigint, text string, spans string, row string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text) if w]


def repeated(ws):
    windows = [tuple(ws[i:i + 3]) for i in range(len(ws) - 2)]
    n = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)})


def test_measures_match_brute_force(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x x", "one\none\n\n \n \none"]
    texts += ["".join(rnd.choices(["a", "B", "cc", "é", "#", " ", " ", "\n", "\x0b", "\xa0"], k=rnd.randint(1, 200))) for _ in range(80)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in rows.select("text", quality_rules.measures(F.col("text")).alias("m")).select("text", "m.*").collect():
        text = r.text or ""
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (
            len(words(text)), sum(map(len, words(text))), repeated(words(text))), repr(text)
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))


def test_windows_that_share_a_hash_are_told_apart(spark):
    # Words made up for the test, so that both windows have the same 64-bit hash.
    one, other = "mornings evenings holidays", "00025932 weekends 0plVSItg"
    texts = [f"{one} x {other}", f"{one} x {other} y {one}", f"{one} x {other} y {one} z {other}"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.measures(F.col("text")).alias("m"))
    assert {r.text: r.m.n_repeat_words for r in rows.collect()} == dict(zip(texts, (0, 6, 12)))


def test_votes_keep_prose_and_drop_junk(spark):
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(500)]
    prose = [" ".join(rnd.choices(vocabulary, k=150)) for _ in range(60)]
    junk = [" ".join(w.upper() + "$$#" for w in rnd.choices(vocabulary, k=150)) for _ in range(10)] + ["spam spam " * 100]
    rows = [(i, t, None, "clash") for i, t in enumerate(prose + junk + [None, "", "too short"])]
    docs = spark.createDataFrame(rows, DOCS)
    kept = quality_rules.good_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(prose))) and kept.columns == docs.columns
    judged = quality_rules.judge(docs).where("kept")
    assert sorted(r.doc_id for r in judged.collect()) == list(range(len(prose)))
    assert quality_rules.good_documents(docs.limit(0)).count() == 0


def test_licence_phrases_and_altered_notices(spark):
    texts = ["Text.\nLicensed under CC BY-NC 4.0. cc-by cc by", "Releasd under teh MIT License", None, "", "all rights reserved ALL RIGHTS reserved",
             "GNU General Public License, version 3", "nothing here", "é" * 50 + " released under the mit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.s for r in docs.select("doc_id", license_scan.scan_licenses(F.col("text")).alias("s")).collect()}
    assert [p.word for p in got[0].phrases] == [3, 8, 10] and got[0].n_words == 12
    assert [(n.label, n.first_word, n.last_word, n.edits) for n in got[0].notices] == [("cc-by-nc", 1, 5, 0)]
    assert got[1].notices == [] and got[2].n_words == got[3].n_words == 0
    assert [p.word for p in got[4].phrases] == [0, 3] and got[5].phrases[0].label == "gpl"
    assert [(n.label, n.first_word, n.last_word) for n in got[7].notices] == [("mit", 1, 5)]
    close = license_scan.scan_text("Relased under the MIT Licence", {}, [license_scan.Notice("released under the mit license", "mit", 12)])
    assert [(n["edits"], n["first_word"], n["last_word"]) for n in close["notices"]] == [(2, 0, 4)]


def test_notices_of_other_licences_are_told_apart(spark):
    texts = {"Released under the MPL license": [], "Licensed under CC BY-ND 4.0": [],
             "Licensed under the Apache License, Version 1.0": [], "Licenced under the Apache Licence, Version 2.0": ["apache-2.0"],
             "Relased under th MIT license.": ["mit"], "Licensed under the GNU Lesser General Public License": ["lgpl"],
             "licensed under the gnu general public licence": ["gpl"], "Licensd under CC BY-SA 4.0": ["cc-by-sa"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = docs.select("text", license_scan.scan_licenses(F.col("text"))["notices"]["label"].alias("labels")).collect()
    assert {r.text: r.labels for r in got} == texts


def leftmost(text, rule):
    return [(rule.kind, m.start(), m.end()) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]


def test_automaton_finds_what_each_expression_finds():
    rules = {r.kind: r for r in (
        secret_scan.BASE_RULES[0], secret_scan.Rule("access", rb"AKIA[A-Z0-9]+", 0, 8), secret_scan.Rule("hex", rb"[0-9a-f]{5,}"))}
    scanner = Scanner(*compile_rules({k: r.pattern for k, r in rules.items()}))
    rnd = random.Random(4)
    parts = [b"token", b"Secret", b"api_key", b"apikey", b"password", b"=", b":", b" ", b"'", b'"', b"AKIA", b"A1", b"abc12", b"f", b"-", b"\n", b"."]
    for _ in range(4000):
        text = b"".join(rnd.choices(parts, k=rnd.randint(0, 14)))
        got = [(s["kind"], s["start"], s["end"]) for s in secret_scan.find_secrets(text, scanner, rules)]
        assert sorted(got) == sorted(x for r in rules.values() for x in leftmost(text, r)), text


def test_secret_spans_count_code_points(spark):
    text = "é\U0001f600 token = \"" + "0123456789abcdef" * 3 + "\""
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    got = {r.doc_id: [tuple(s) for s in r.s] for r in docs.select("doc_id", secret_scan.secrets(F.col("text")).alias("s")).collect()}
    assert got == {1: [("assign", 3, 60), ("hex", 12, 60)], 2: [], 3: []}


EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
OTHERS = {"ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    odd = [int(d) for d in digits[::-2]] + [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return sum(odd) % 10 == 0


def valid(kind, value):
    n = len(re.sub("[^0-9]", "", value))
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= n <= 19 and luhn(re.sub("[^0-9]", "", value)), "phone": 9 <= n <= 15}[kind]


def test_checked_personal_data_matches_plain_search(spark):
    rnd = random.Random(6)
    parts = ["a", "b.c", "@", "@x.org", "_", ".", "4111 1111 1111 1111", "12", "300", "1.2.3.4", "+1 (482) 555-0163", " ", " ", "-", "é", "\U0001f600", "+"]
    texts = [None, "", "9" * 5000, "a" * 5000 + "@"] + ["".join(rnd.choices(parts, k=rnd.randint(1, 12))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], DOCS)
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        want = [(k, m.start(), m.end()) for k, p in {"email": EMAIL, **OTHERS}.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in r.spans if s.kind in personal_data.CHECKED and valid(s.kind, text[s.start:s.end])] == want, repr(text)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_every_example_of_personal_data_counts(spark):
    # made-up matches, more than fit in a small sample
    spans = spark.range(30_000).select(F.col("id").cast("string").alias("value"), F.lit("").alias("before"), F.lit("").alias("after"),
                                       (F.col("id") % 3 == 0).alias("valid"), (F.col("id") % 5).cast("double").alias("f"))
    rows = personal_data.weighted_examples(spans, ["f"]).collect()
    assert sum(r.weight for r in rows) == 30_000 and sum(r.weight for r in rows if r.label) == 10_000 and len(rows) == 20
