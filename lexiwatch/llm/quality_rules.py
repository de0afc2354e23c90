"""Text quality by weak supervision.

Simple rules look at each text and vote good, bad or not at all. No rule is trusted
outright: expectation-maximisation estimates from the votes alone how often each rule is
right about good and about bad texts, and a text is kept by its posterior probability of
being good. Votes are first counted per combination, of which there are a few hundred at
most, so the estimation does not grow with the corpus.

Everything is a column expression over the whole text. A null or empty text has no words
and is rejected, as is any text below the word minimum or mostly made of repeats. Repeated
three-word windows are found by their hashes and then compared word by word. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.common import SPACE, documents, stored, without_spaces

#: Fewer words than this, or more than this percentage of repeated words, is never kept.
MIN_WORDS, MAX_REPEATED = 50, 50
ROUNDS = 50
#: What is expected of any rule before votes are seen: how often it votes so on good and
#: on bad texts. It weighs as much as PRIOR_SHARE of the texts.
EXPECTED = {1: (0.90, 0.5), 0: (0.09, 0.1), -1: (0.01, 0.4)}
PRIOR_SHARE = 0.2


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``words``.

    Window hashes carry their position in the low bits. Sorted, equal hashes stand side by
    side; only their windows are sorted by their words, since different windows may share a
    hash. Each repeated window then adds the words that the one before it left out.
    """
    def count(words: Column) -> Column:
        bits = F.length(F.bin(F.size(words)))
        low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        return let(F.struct(low.alias("low"), (F.lit((1 << 63) - 1) - low).alias("high")), lambda mask: let(
            F.sort_array(F.transform(
                F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(mask["high"]) + i)),
            lambda s: covered(words, s, mask["low"])))

    def repeated(windows: Column) -> Column:
        same = lambda w, i: F.coalesce(w["words"] == F.get(windows, i)["words"], F.lit(False))
        return F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))

    def covered(words: Column, s: Column, low: Column) -> Column:
        pairs = F.filter(F.sequence(F.lit(0), F.greatest(F.size(s) - 2, F.lit(0))),
                         lambda i: F.get(s, i).bitwiseXOR(F.get(s, i + 1)) <= low)
        alike = F.array_distinct(F.flatten(F.transform(
            pairs, lambda i: F.array(F.get(s, i).bitwiseAND(low), F.get(s, i + 1).bitwiseAND(low)))))
        word = lambda at, i: F.get(words, (at + i).cast("int"))
        windows = F.sort_array(F.transform(alike, lambda at: F.struct(
            F.struct(*[word(at, i).alias(f"w{i}") for i in range(3)]).alias("words"), at.alias("at"))))
        places = F.sort_array(F.transform(let(windows, repeated), lambda w: w["at"]))
        added = let(places, lambda p: F.transform(
            p, lambda at, i: F.least(F.lit(3).cast("bigint"), F.coalesce(at - F.get(p, i - 1), F.lit(3)))))
        return F.aggregate(added, F.lit(0).cast("bigint"), lambda total, n: total + n)

    return let(words, count)


def measures(text: Column) -> Column:
    """What the rules look at, as one struct. Each part of the text is computed once."""
    text = F.coalesce(text, F.lit(""))
    words = let(F.array_remove(F.split(text, SPACE + "+"), ""), lambda w: F.struct(
        F.size(w).alias("count"), repeated_words(w).alias("repeated")))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.struct(
        F.size(x).alias("count"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    dropped = lambda chars: F.length(text) - F.length(F.regexp_replace(text, chars, ""))
    parts = F.struct(words.alias("words"), lines.alias("lines"), F.length(without_spaces(text)).alias("chars"),
                     dropped(r"[#*$%&|<>]++").alias("symbols"), dropped(r"\p{Lu}++").alias("capitals"))
    named = {"n_words": "words.count", "n_repeat_words": "words.repeated", "n_lines": "lines.count",
             "n_dup_lines": "lines.repeated", "word_chars": "chars", "n_symbols": "symbols", "n_capitals": "capitals"}

    def flat(p: Column) -> Column:
        def part(path: str) -> Column:
            value = p
            for name in path.split("."):
                value = value[name]
            return value.cast("bigint")
        return F.struct(*[part(path).alias(name) for name, path in named.items()])

    return let(parts, flat)


def _vote(value: Column, good: float, bad: float) -> Column:
    """1 up to ``good``, -1 from ``bad`` on, 0 in between and for null."""
    return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)


#: The rules: each turns the measures of a text into a vote.
RULES: dict[str, Callable[[Column], Column]] = {
    "word_length": lambda m: _vote(F.abs(F.try_divide(m["word_chars"], m["n_words"]) - 6), 3, 6),
    "symbols": lambda m: _vote(F.try_divide(m["n_symbols"], m["n_words"]), 0.02, 0.1),
    "symbol_chars": lambda m: _vote(F.try_divide(m["n_symbols"], m["word_chars"]), 0.004, 0.02),
    "capitals": lambda m: _vote(F.try_divide(m["n_capitals"], m["word_chars"]), 0.15, 0.3),
    "repeated_words": lambda m: _vote(F.try_divide(m["n_repeat_words"], m["n_words"]), 0.2, 0.4),
    "repeated_lines": lambda m: _vote(F.try_divide(m["n_dup_lines"], m["n_lines"]), 0.1, 0.3),
}


def fails(m: Column) -> Column:
    """Too short, or mostly repeats: rejected whatever the rules say."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def votes(m: Column) -> Column:
    """One vote per rule; null for texts that are rejected anyway, which teach nothing."""
    return F.when(~fails(m), F.array(*[rule(m) for rule in RULES.values()]))


def fit_votes(voted: DataFrame) -> Callable[[Column], Column]:
    """Learn from ``voted`` (votes) how to turn votes into the probability of a good text.

    The combinations of votes are counted by Spark; the estimation itself only sees those
    counts, at most three to the power of the number of rules. At first, texts with any
    vote against them are taken to be bad.
    """
    seen = [(row.votes, row["count"]) for row in voted.groupBy("votes").count().orderBy("votes").collect()
            if row.votes is not None]
    total = sum(n for _, n in seen)
    belief = PRIOR_SHARE * total + 1
    good = [0.1 if -1 in vote else 0.95 for vote, _ in seen]
    for _ in range(ROUNDS):
        n_good = sum(n * p for (_, n), p in zip(seen, good))
        prior = math.log((n_good + 1) / (total - n_good + 1))
        weights = []  # per rule, the log odds that each vote speaks for a good text
        for j in range(len(RULES)):
            agree = {v: [belief * g, belief * b] for v, (g, b) in EXPECTED.items()}
            for (vote, n), p in zip(seen, good):
                agree[vote[j]][0] += n * p
                agree[vote[j]][1] += n * (1 - p)
            weights.append({v: math.log(g / (n_good + belief)) - math.log(b / (total - n_good + belief))
                            for v, (g, b) in agree.items()})
        good = [1 / (1 + math.exp(-max(-500, min(500, prior + sum(w[v] for w, v in zip(weights, vote))))))
                for vote, _ in seen]

    def posterior(votes: Column) -> Column:
        odds = F.lit(prior)
        for j, w in enumerate(weights):
            odds = odds + F.when(votes[j] == 1, w[1]).when(votes[j] == -1, w[-1]).when(votes[j] == 0, w[0])
        return 1 / (1 + F.exp(-odds))

    return posterior


def verdict(posterior: Callable[[Column], Column], m: Column) -> Column:
    """Struct of the reported measures, ``base_failed``, ``kept`` and ``posterior``, the
    probability of a good text (null where the text is rejected without a vote)."""
    return let(let(votes(m), posterior), lambda p: F.struct(
        *[m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        fails(m).alias("base_failed"), F.coalesce(p >= 0.5, F.lit(False)).alias("kept"), p.alias("posterior")))


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, measures, verdict) for every row of ``docs`` (doc_id, text)."""
    measured = stored(docs.select("doc_id", measures(F.col("text")).alias("m")), "quality_measures")
    posterior = fit_votes(measured.select(votes(F.col("m")).alias("votes")))
    return measured.select("doc_id", verdict(posterior, F.col("m")).alias("v")).select("doc_id", "v.*")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    posterior = fit_votes(docs.select(let(measures(F.col("text")), votes).alias("votes")))
    return docs.where(let(measures(F.col("text")), lambda m: verdict(posterior, m)["kept"]))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, data_dir))
