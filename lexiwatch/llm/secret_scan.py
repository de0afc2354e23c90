"""Find passwords, tokens and keys with one automaton for all rules.

The rules are compiled once into a minimal deterministic automaton, whose transition
arrays are sent to the tasks. One pass over a text's bytes gives every position where a
rule's match ends. Of each unbroken run of such positions the last one ends a match;
the rule's own expression then fixes where it begins and whether its secret part is long
enough. Matches of one kind do not overlap, and one that is too short still uses up its
text, as if the rule had been searched for from left to right.

Null and empty texts have no findings. Spans count code points, end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.automaton import Scanner, compile_rules
from lexiwatch.llm.common import documents, text_or_empty


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the group holding the secret, that group's least length."""
    kind: str
    pattern: bytes
    group: int = 0
    least: int = 0


#: Rules whose findings are counted, in their order of report.
BASE_RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", rb"AKIA[A-Z0-9]+", 0, 16),
    # at least 32 characters stand in the expression: shorter runs are in every word
    Rule("hex", rb"[0-9a-f]{32,}"),
)
#: Formats of well-known services and key files.
MORE_RULES = (
    Rule("github", rb"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", rb"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("stripe", rb"[rs]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("key_file", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(data: bytes, scanner: Scanner, rules: dict[str, Rule]) -> list[dict]:
    """Findings in one text (UTF-8), by start and then by the order of the rules."""
    hits = scanner.ends(data)
    if not hits:
        return []
    runs: dict[str, list[int]] = {}
    for end, kinds in hits:
        for kind in kinds:
            ends = runs.setdefault(kind, [])
            if ends and ends[-1] == end - 1:
                ends[-1] = end
            else:
                ends.append(end)
    found = []
    for order, (kind, rule) in enumerate(rules.items()):
        done = 0
        for end in runs.get(kind, ()):
            match = re.compile(rule.pattern).search(data, done, end)
            if match:
                done = match.end()
                if len(match[rule.group]) >= rule.least:
                    found.append((match.start(), order, kind, match.end()))
    chars = lambda a, b: len(data[a:b].decode("utf-8", "surrogatepass"))
    out, last, at = [], 0, 0
    for start, _, kind, end in sorted(found):
        at += chars(last, start)
        last = start
        out.append({"kind": kind, "start": at, "end": at + chars(start, end)})
    return out


def secrets(text: Column, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Array of (kind, start, end), ordered by start."""
    by_kind = {r.kind: r for r in rules}
    automaton = compile_rules({r.kind: r.pattern for r in rules})

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = Scanner(*automaton)
        return pa.array([find_secrets((t.as_py() or "").encode("utf-8", "surrogatepass"), scanner, by_kind)
                         for t in texts], SPANS)

    return scan(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = documents(spark, data_dir).select("doc_id", secrets(text_or_empty()).alias("spans"))
    base = [r.kind for r in BASE_RULES]
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts,
                        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
