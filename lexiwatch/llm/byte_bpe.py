"""Byte-level BPE encoding and decoding with a given vocabulary.

The distinct words of a block of documents are encoded together. An inverted index maps
each mergeable pair of tokens, by the token it becomes, to the places where it stands.
Merges are replayed in the order of their ranks over all words at once; each touches only
the places in its own list, as one array, and the pairs beside them. Encoded words stay with
the Python worker, so a word is seldom merged twice.

Token ids are returned as packed little-endian unsigned 32-bit integers. A null or empty
text has no tokens. Decoding gives back the text's UTF-8 bytes exactly.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, text_or_empty

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's authors split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token always begins at a space that a non-space follows, so a text can be cut there.
CUT = re.compile(r"(?= \S)")
#: Words remembered by a worker, and characters of a block of documents.
REMEMBERED, BLOCK_CHARS = 500_000, 6_000_000
#: Above every token id: a pair of tokens is numbered left * WIDTH + right.
WIDTH = 1 << 31


class Vocabulary:
    """Ranks as merges, with the words encoded so far."""

    def __init__(self, rank_file: bytes):
        self.tokens = [b""] * len(rank_file.splitlines())
        for line in rank_file.splitlines():
            token, rank = line.split()
            self.tokens[int(rank)] = base64.b64decode(token)
        ranks = {t: i for i, t in enumerate(self.tokens)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = sorted((ranks[t[:i]] * WIDTH + ranks[t[i:]], rank) for t, rank in ranks.items()
                        for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([pair for pair, _ in merges] + [np.iinfo(np.int64).max])
        self.merged = np.array([rank for _, rank in merges] + [-1])
        self.parts = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word (none empty), all merged together in rank order."""
        if not words:
            return []
        ends = np.cumsum([len(word) for word in words])
        n = int(ends[-1])
        # position n stands for "no neighbour"; merged-away positions and it hold -1
        ids = np.append(self.single[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = after[n] = before[0] = n
        before[ends] = n
        places, ranks = {}, []

        def rank_at(left: np.ndarray) -> np.ndarray:
            pair = ids[left].astype(np.int64) * WIDTH + ids[after[left]]
            at = np.searchsorted(self.pairs, pair)
            return np.where(self.pairs[at] == pair, self.merged[at], -1)

        def note(left: np.ndarray) -> None:
            rank = rank_at(left)
            left, rank = left[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            left, rank = left[order], rank[order]
            starts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist()] if len(rank) else []
            for start, end, merged in zip(starts, [*starts[1:], len(rank)], rank[starts].tolist() if starts else []):
                if merged not in places:
                    places[merged] = []
                    heappush(ranks, merged)
                places[merged].append(left[start:end])

        note(np.arange(n))
        while ranks:
            rank = heappop(ranks)
            left = np.unique(np.concatenate(places.pop(rank)))
            left = left[rank_at(left) == rank]  # others lost a neighbour in the meantime
            right = after[left]
            overlaps = np.flatnonzero(right[:-1] == left[1:]).tolist()
            if overlaps:  # as in a run of one letter: the first pair goes first
                free = np.ones(len(left), bool)
                for i in overlaps:
                    free[i + 1] = not free[i]
                left, right = left[free], right[free]
            ids[left], ids[right] = rank, -1
            after[left] = following = after[right]
            before[following] = left
            note(np.concatenate([left, before[left]]))
        alive = ids[:n] >= 0
        packed = ids[:n][alive].astype("<u4").tobytes()
        stops = (4 * np.cumsum(alive)[ends - 1]).tolist()
        return [packed[start:stop] for start, stop in zip([0, *stops], stops)]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces of text not met before."""
        split = {p: tuple(self.parts(p)) for p in pieces}
        words = list(set().union(*split.values()))
        ids = dict(zip(words, self.replay([w.encode("utf-8", "surrogatepass") for w in words])))
        self.known |= {p: b"".join([ids[w] for w in ws]) for p, ws in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [CUT.split(text) for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def _blocks(texts: pa.Array):
    block, chars = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def read_ranks(path: str | None = None) -> bytes:
    """A rank file: one base64 token and its rank per line; by default from TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each text, as packed little-endian unsigned 32-bit integers."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        return pa.array([i for block in _blocks(texts) for i in vocabulary.encode(block)], pa.binary())

    return ids(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The UTF-8 bytes that packed token ids stand for."""
    @F.arrow_udf("binary")
    def text(packed: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        return pa.array([vocabulary.decode(p.as_py() or b"") for p in packed], pa.binary())

    return text(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """``ids`` of each text and ``decoded``, the bytes that these ids stand for.

    One function for both: Spark would run the encoder again to feed a separate decoder.
    """
    @F.arrow_udf("ids binary, decoded binary")
    def tokens(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        ids = [i for block in _blocks(texts) for i in vocabulary.encode(block)]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(vocabulary.decode, ids), pa.binary())], ["ids", "decoded"])

    return tokens(text)


def encoded_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row of ``docs`` (doc_id, text)."""
    ranks = read_ranks(rank_path)
    tokens = docs.select("doc_id", round_trip(text_or_empty(), ranks).alias("tokens"))
    return tokens.select("doc_id", (F.length("tokens.ids") / 4).cast("bigint").alias("n_tokens"), "tokens.ids",
                         "tokens.decoded")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return encoded_documents(documents(spark, data_dir)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
