"""Find licence phrases and short licence notices, also where a notice was altered a little.

A text is first reduced to its words in lower case, single-spaced. Fixed phrases are
found as whole consecutive words. Notices may differ by a few edits: a notice allowed
``k`` edits is cut into ``k + 1`` pieces, one of which must then occur unchanged, so a
plain search for the pieces finds every candidate place. There the ``regex`` library's
bounded-error matching confirms the notice and counts its edits. Edits may not touch the words
that tell one licence from another, such as its name or version.

Null and empty texts have no words and no labels. A place that repeats is reported each
time. Words are numbered from 0.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, text_or_empty

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices, as words in lower case, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}

#: Words of a notice that must stand unchanged, by label.
DECIDING = {"mit": ["mit"], "apache-2.0": ["apache", "2 0"], "gpl": ["gnu general"], "lgpl": ["lesser"], "mpl": ["mozilla"],
            "cc-by-nc": ["cc by nc"], "cc-by-sa": ["cc by sa"], "cc-by": ["attribution"], "public-domain": ["public domain"]}

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

#: Everything but digits, letters and non-ASCII bytes separates words; A-Z becomes a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))

SCAN = pa.struct([("n_words", pa.int64()),
                  ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                  ("notices", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                  ("last_word", pa.int64()), ("edits", pa.int32()),
                                                  ("score", pa.float64())])))])
SCAN_DDL = ("n_words bigint, phrases array<struct<label string, word bigint>>, "
            "notices array<struct<label string, first_word bigint, last_word bigint, edits int, score double>>")


def _places(text: str, part: str):
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Notice:
    """A notice with its exact pieces and its error-tolerant pattern."""

    def __init__(self, words: str, label: str, chars_per_edit: int, deciding: list[str] | None = None):
        self.words, self.label = words, label
        self.deciding = [f" {part} " for part in deciding or [] if f" {part} " in f" {words} "]
        self.edits = len(words) // chars_per_edit
        cuts = [len(words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.seeds = [(a, words[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rf"(?b)(?:{regex.escape(words, literal_spaces=True)}){{e<={self.edits}}}")

    def find(self, text: str):
        """(start, end, edits) of each place in a normalised text, from left to right."""
        starts = sorted({at - offset for offset, seed in self.seeds for at in _places(text, seed)})
        done = 0
        for start in starts:
            low, high = max(done, start - self.edits), start + len(self.words) + self.edits
            if low < high and (found := self.pattern.search(text, low, high)):
                if all(part in f" {found[0].strip()} " for part in self.deciding):
                    yield found.start(), found.end(), sum(found.fuzzy_counts)
                done = found.end()


def scan_text(text: str, phrases: dict[str, str], notices: list[Notice]) -> dict:
    words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    out = {"n_words": len(words), "phrases": [], "notices": []}
    for phrase, label in phrases.items():
        word = last = 0
        for at in _places(line, f" {phrase} "):
            word += line.count(" ", last, at)
            last = at
            out["phrases"].append({"label": label, "word": word})
    for notice in notices:
        word = last = 0
        for start, end, edits in notice.find(line):
            # a match may begin or end on the space beside its first or last word
            start += line[start] == " "
            word += line.count(" ", last, start)
            last = start
            out["notices"].append({
                "label": notice.label, "first_word": word - 1, "edits": edits,
                "last_word": word - 1 + line.count(" ", start, end - (line[end - 1] == " ")),
                "score": 1 - edits / len(notice.words)})
    return out


def scan_licenses(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  chars_per_edit: int = CHARS_PER_EDIT, deciding: dict[str, list[str]] = DECIDING) -> Column:
    """Struct of n_words, phrases (label, word) and notices (label, words, edits, score)."""

    @F.arrow_udf(SCAN_DDL)
    def scan(texts: pa.Array) -> pa.Array:
        known = [Notice(words, label, chars_per_edit, deciding.get(label)) for words, label in notices.items()]
        return pa.array([scan_text(t.as_py() or "", phrases, known) for t in texts], SCAN)

    return scan(text)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the number and range of the phrases found."""
    found = documents(spark, data_dir).select("doc_id", scan_licenses(text_or_empty()).alias("s"))
    places, named = F.col("s.phrases.word"), F.col("s.phrases.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "s.n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.col("s.notices.label"))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max("s.notices.score"), F.lit(0.0))).alias("score"),
        F.col("s.notices").alias("notices"))
