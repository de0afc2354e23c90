"""Passages that occur more than once in a corpus, found by suffix automata.

A passage counts as repeated from ``window`` words on. One automaton of the whole corpus would
not fit anywhere, and streaming every document past the automaton of every shard would take
time in the square of the corpus. So windows are dealt to shards by content:

* Each window of a document is filed under its anchor, the phrase of ``PHRASE`` words in it with
  the smallest hash. Equal windows have equal anchors. Neighbouring windows mostly share one,
  and form a segment.
* Equal segments are counted, not copied: the reference text of a shard is one copy of each
  segment whose anchor occurs more than once (one for each salt, where a frequent anchor is
  dealt over several tasks).
* A shard's suffix automaton is built from that text, a bounded block at a time. Streaming the
  segments through it gives matching statistics: how long a string ending at each word occurs at
  least twice. Where that reaches the window length, the words are a repeated span.
* Spans go back to all documents that hold the segment.

An anchor that stands in very many different segments, such as a common line, would make one
large shard. Its segments are cut into single windows, which are filed under their own hash.

Null and empty texts have no words. Rows that agree in id and text are two documents, so their
windows are repeated. The rows must come in the same order when a lost task is run again, as
those of a stored table do. Texts shorter than the window never lose a word. An empty table gives an
empty result. Very long texts are read whole; their memory grows with their number of words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, row_key, stored, text_or_empty

#: Words of an anchor phrase.
PHRASE = 8
#: Words that one automaton holds, but for the segments of a last anchor.
BLOCK_WORDS = 100_000
#: An anchor with more different segments than this has them cut into single windows.
CROWD = 1_000
#: An anchor's rows are dealt over at most so many tasks.
SALTS = 64
#: So many segments are looked at together for frequent anchors, which get a task for every ``HEAVY`` rows.
DEALT_ROWS, HEAVY = 1 << 17, 16

KEYS = ["__id", "__no_id", "__text"]
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split()


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbours, by joining runs of doubling length."""
    done, step = 1, 0
    while done < size:
        shift = min(done, size - done)
        hashes = hashes[:-shift] * _MIX[step % 6] + hashes[shift:]
        hashes ^= hashes >> np.uint64(32)
        done, step = done + shift, step + 1
    return hashes * _MIX[6]


def _lowest(values: np.ndarray, size: int) -> np.ndarray:
    """Where the first smallest of every ``size`` neighbouring values stands."""
    place, done = np.arange(len(values)), 1
    while done < size:
        shift = min(done, size - done)
        left = values[:-shift] <= values[shift:]
        place = np.where(left, place[:-shift], place[shift:])
        values = np.where(left, values[:-shift], values[shift:])
        done += shift
    return place


def segments(text: str, window: int) -> dict[str, np.ndarray] | None:
    """The segments of a text: hash of the anchor, hash of the words, first word, number of windows."""
    words = _words(text)
    if len(words) < window:
        return None
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    phrases = _run_hashes(hashes, PHRASE)
    anchors = _lowest(phrases, window - PHRASE + 1)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:], [len(anchors)]]) - 1
    whole = _run_hashes(hashes, window)
    ends = whole[first] * _MIX[0] + (whole[last] ^ (whole[last] >> np.uint64(29))) * _MIX[1]
    return {"anchor": phrases[anchors[first]].view(np.int64),
            "segment": (ends + (last - first).astype(np.uint64) * _MIX[2]).view(np.int64),
            "start": first.astype(np.int32), "windows": (last - first + 1).astype(np.int32)}


def _spread(rows: pd.DataFrame, heavy: int) -> pd.DataFrame:
    """Deal anchors that are frequent among ``rows`` over several salts, one for every ``heavy`` rows.

    Salt 0 is an anchor's home. A dealt anchor leaves one row there, without a segment, from
    which its other occurrences learn that they are not alone.
    """
    _, which, times = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
    salts = np.minimum(times // heavy, SALTS)[which]
    dealt = rows.assign(salt=np.where(salts > 1, 1 + np.arange(len(rows)) % np.maximum(salts, 1), 0).astype(np.int32))
    markers = dealt[salts > 1].drop_duplicates("anchor").assign(salt=np.int32(0), windows=np.int32(0))
    return pd.concat([dealt, markers])


def _segment_rows(texts: DataFrame, window: int) -> DataFrame:
    """The segments whose anchor occurs more than once, a row each, with the keys of their document."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for *keys, text in batch[KEYS + ["text"]].itertuples(index=False):
                found = segments(text, window)
                if found:
                    waiting.append((keys, found))
                    size += len(found["start"])
                if size >= DEALT_ROWS:
                    yield _spread(_joined(waiting), HEAVY)
                    waiting, size = [], 0
        if waiting:
            yield _spread(_joined(waiting), HEAVY)

    rows = texts.mapInPandas(cut, "__id bigint, __no_id boolean, __text bigint, anchor bigint, segment bigint, "
                                  "start int, windows int, salt int").repartition("anchor", "salt")
    together = Window.partitionBy("anchor", "salt").orderBy("segment").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumn("times", F.count(F.lit(1)).over(together))
            .where(((F.col("times") > 1) | (F.col("salt") > 0)) & (F.col("windows") > 0)).drop("times"))


def _joined(found: list[tuple]) -> pd.DataFrame:
    sizes = [len(s["start"]) for _, s in found]
    columns = {name: np.repeat([keys[i] for keys, _ in found], sizes) for i, name in enumerate(KEYS)}
    return pd.DataFrame(columns | {c: np.concatenate([s[c] for _, s in found]) for c in found[0][1]})


class SuffixAutomaton:
    """All substrings of the word sequences added to it, with how often each occurs."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, steps: dict, link: int, length: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, start: int, word, target: int) -> int:
        """Give the strings that reach ``target`` from ``start`` a state of their own."""
        clone = self._state(self.next[target].copy(), self.link[target], self.length[start] + 1)
        self.link[target] = clone
        while start >= 0 and self.next[start].get(word) == target:
            self.next[start][word] = clone
            start = self.link[start]
        return clone

    def add(self, words: list, copies: int) -> None:
        state = 0
        for word in words:
            target = self.next[state].get(word)
            if target is not None:
                if self.length[target] != self.length[state] + 1:
                    target = self._split(state, word, target)
            else:
                target, at = self._state({}, 0, self.length[state] + 1), state
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = target
                    at = self.link[at]
                if at >= 0:
                    known = self.next[at][word]
                    if self.length[known] != self.length[at] + 1:
                        known = self._split(at, word, known)
                    self.link[target] = known
            state = target
            self.count[state] += copies

    def finish(self) -> None:
        """Settle how often each state's strings occur, and how much of them occurs twice."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            self.count[self.link[state]] += self.count[state]
        self.twice = [0] * len(self.next)
        for state in order:
            self.twice[state] = self.length[state] if self.count[state] > 1 else self.twice[self.link[state]]

    def matching_statistics(self, words: list) -> Iterator[int]:
        """For each word of an added sequence: the longest string ending there that occurs twice."""
        state = 0
        for word in words:
            state = self.next[state][word]
            yield self.twice[state]


def _spans(block: list[tuple], window: int) -> pd.DataFrame:
    """The repeated span of each piece of a block, as words of its segment before and after it."""
    automaton = SuffixAutomaton()
    for *_, copies, words in block:
        automaton.add(words, copies)
    automaton.finish()
    found = []
    for segment, salt, before, after, _, words in block:
        ends = [i for i, n in enumerate(automaton.matching_statistics(words)) if n >= window]
        if ends:  # all windows of a segment hold its anchor, so that they overlap
            found.append((segment, salt, before + ends[0] + 1 - window, after + len(words) - 1 - ends[-1]))
    return pd.DataFrame(found, columns=["segment", "salt", "before", "after"])


def _match(shards: DataFrame, window: int) -> DataFrame:
    """Stream each shard's segments through its automaton; rows come sorted by shard."""
    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size, shard = [], 0, None
        for batch in batches:
            for at, *piece, text in batch.itertuples(index=False):
                if at != shard and size >= BLOCK_WORDS:
                    yield _spans(block, window)
                    block, size = [], 0
                shard = at
                block.append((*piece, text.split(" ")))
                size += len(block[-1][-1])
        if block:
            yield _spans(block, window)

    return shards.mapInPandas(stream, "segment bigint, salt int, before int, after int")


def _reference(found: DataFrame) -> DataFrame:
    """One place of each different segment and salt, with its number of copies."""
    kinds = found.groupBy("anchor", "salt", "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEYS, "start", "windows")).alias("place"))
    crowds = kinds.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowded"))
    return kinds.join(crowds, "anchor", "left").select("place.*", "anchor", "segment", "salt", "copies",
                                                       F.coalesce("crowded", F.lit(False)).alias("crowded"))


def _shards(texts: DataFrame, reference: DataFrame, window: int) -> DataFrame:
    """The words of the reference segments, dealt by anchor."""
    columns = ["start", "windows", "anchor", "segment", "salt", "copies", "crowded"]
    wanted = reference.groupBy(*KEYS).agg(F.collect_list(F.struct(*columns)).alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, *places in batch.itertuples(index=False):
                words = text.encode("utf-8", "surrogatepass").split()
                for start, windows, anchor, segment, salt, copies, crowded in zip(*(p.tolist() for p in places)):
                    if not crowded:
                        passage = b" ".join(words[start:start + windows + window - 1]).decode("utf-8", "replace")
                        rows.append((anchor, segment, salt, 0, 0, copies, passage))
                        continue
                    for i in range(windows):
                        passage = b" ".join(words[start + i:start + i + window])
                        rows.append((xxhash.xxh64_intdigest(passage) - 2 ** 63, segment, salt, i, windows - 1 - i, copies,
                                     passage.decode("utf-8", "replace")))
            yield pd.DataFrame(rows, columns=["shard", "segment", "salt", "before", "after", "copies", "words"])

    return (texts.join(wanted, KEYS).select("text", *[F.col(f"wanted.{c}").alias(c) for c in columns])
            .mapInPandas(fetch, "shard bigint, segment bigint, salt int, before int, after int, copies bigint, words string")
            .repartition("shard").sortWithinPartitions("shard"))


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(keys, low, high) for every text of (keys, text) with a repeated passage.

    ``low`` and ``high`` list where spans of words start and end, the end excluded; they may overlap.
    """
    found = stored(_segment_rows(texts, window), "segments")
    repeated = _match(_shards(texts, _reference(found), window), window).groupBy("segment", "salt").agg(
        F.min("before").alias("before"), F.min("after").alias("after"))
    span = F.struct((F.col("start") + F.col("before")).alias("low"),
                    (F.col("start") + F.col("windows") + window - 1 - F.col("after")).alias("high"))
    spans = found.join(repeated, ["segment", "salt"]).groupBy(*KEYS).agg(F.collect_list(span).alias("spans"))
    return spans.select(*KEYS, "spans.low", "spans.high")


def _cut(text: str, low, high) -> tuple[int, int, bytes]:
    words = _words(text)
    if low is None:
        return len(words), 0, b" ".join(words)
    edges = np.bincount(low, minlength=len(words) + 1) - np.bincount(high, minlength=len(words) + 1)
    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return len(words), len(words) - len(kept), b" ".join(kept)


def without_repeats(docs: DataFrame, window: int = 35, digest: bool = False) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words of passages that occur elsewhere.

    Returns doc_id, n_words, n_removed and ``kept``: the words left, joined by single spaces, or
    the SHA-256 of that text if ``digest`` is set. Other columns of ``docs`` are not read.
    """
    if window < PHRASE:
        raise ValueError(f"a passage has at least {PHRASE} words")
    texts = docs.select(*row_key(), text_or_empty().alias("text"))

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def cut(text: pd.Series, low: pd.Series, high: pd.Series) -> pd.DataFrame:
        rows = []
        for spans in zip(text, low, high):
            n, removed, kept = _cut(*spans)
            rows.append((n, removed, hashlib.sha256(kept).hexdigest() if digest else kept.decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    doc_id = F.when(~F.col("__no_id"), F.col("__id")).alias("doc_id")
    return (texts.join(repeated_spans(texts, window), KEYS, "left")
            .select(doc_id, cut("text", "low", "high").alias("cut")).select("doc_id", "cut.*"))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 35 words that occur elsewhere, and a digest of the rest."""
    return without_repeats(documents(spark, data_dir), digest=True).withColumnRenamed("kept", "kept_sha256")
