"""Text cleaning and tokenisation as Spark column expressions.

Everything except entity decoding runs inside the JVM (whole-stage codegen).
Entity decoding needs the full HTML5 reference table, so it goes through an
Arrow-batched pandas UDF, and only for texts that contain an ``&``.
"""

from __future__ import annotations

import html
from dataclasses import asdict, dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode White_Space plus the information separators U+001C..U+001F: the set of
# characters that Python's str.split() treats as whitespace.
WHITESPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# A tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# A word token: two or more Unicode letters, digits or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"
# A whitespace-delimited token: a maximal run of non-whitespace characters.
NON_SPACE_TOKEN = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]+"


@dataclass(frozen=True)
class CleaningConfig:
    """Which cleaning steps to apply; every step is on by default."""

    lowercase: bool = True
    remove_html_tags: bool = True
    decode_html_entities: bool = True
    normalize_whitespace: bool = True

    def as_dict(self) -> dict:
        return asdict(self)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(StringType())
def _unescape_html(texts: pd.Series) -> pd.Series:
    return texts.map(lambda s: html.unescape(s) if isinstance(s, str) else None)


def lowercase(c) -> Column:
    """Full Unicode lowercasing (final sigma by context)."""
    return F.lower(_col(c))


def strip_tags(c, pattern: str = TAG_PATTERN, replacement: str = " ") -> Column:
    """Replace each tag with a space; script and style bodies are kept."""
    return F.regexp_replace(_col(c), pattern, replacement)


def decode_entities(c) -> Column:
    """One pass of HTML5 character-reference decoding.

    Rows without ``&`` are passed to the UDF as null, so they never leave the JVM.
    """
    c = _col(c)
    return F.coalesce(_unescape_html(F.when(c.contains("&"), c)), c)


def normalize_whitespace(c) -> Column:
    """Collapse whitespace runs to one space, trim, drop the space before ? and !."""
    c = F.regexp_replace(_col(c), WHITESPACE + "+", " ")
    c = F.trim(c)
    return F.regexp_replace(c, " ([?!])", "$1")


def trim_whitespace(c) -> Column:
    """Remove whitespace at both ends."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def clean_text(c, config: CleaningConfig | None = None) -> Column:
    """Lowercase, strip tags, decode entities, normalise whitespace -- in that order."""
    config = config or CleaningConfig()
    c = _col(c)
    if config.lowercase:
        c = lowercase(c)
    if config.remove_html_tags:
        c = strip_tags(c)
    if config.decode_html_entities:
        c = decode_entities(c)
    if config.normalize_whitespace:
        c = normalize_whitespace(c)
    return c


def word_tokens(c) -> Column:
    """Runs of two or more word characters, case kept; null text gives null."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_TOKEN), 0)


def whitespace_tokens(c) -> Column:
    """Maximal non-whitespace runs; punctuation stays attached; '' gives []."""
    return F.regexp_extract_all(_col(c), F.lit(NON_SPACE_TOKEN), 0)


def ngrams(tokens, n: int) -> Column:
    """Space-joined n-grams of a token array; shorter arrays give []."""
    tokens = _col(tokens)
    if n == 1:
        return tokens
    size = F.size(tokens)
    grams = F.transform(F.sequence(F.lit(1), size - n + 1),
                        lambda i: F.array_join(F.slice(tokens, i, n), " "))
    if n == 2:
        # zip of the array with itself shifted by one: no per-gram slice.
        grams = F.zip_with(F.slice(tokens, 1, size - 1), F.slice(tokens, 2, size - 1),
                           lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def ngram_terms(tokens, ngram_range: tuple[int, int] = (1, 2)) -> Column:
    """All n-grams for n in the inclusive range, unigrams first."""
    lo, hi = ngram_range
    parts = [ngrams(tokens, n) for n in range(lo, hi + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def text_terms(c, ngram_range: tuple[int, int] = (1, 2)) -> Column:
    """Terms of a cleaned text: word tokens and their adjacent pairs.

    Use on a column reference inside a projection; lambdas never see the regex.
    """
    return ngram_terms(word_tokens(c), ngram_range)


def with_terms(df, text_col: str, out_col: str = "terms", ngram_range: tuple[int, int] = (1, 2)):
    """Add the term array of ``text_col``.

    Tokens are extracted in their own projection and referenced by name, so
    the n-gram expressions (some of which are lambdas) never re-run the regex
    per element.
    """
    tok = "__tokens"
    return (df.withColumn(tok, word_tokens(F.col(text_col)))
            .withColumn(out_col, ngram_terms(F.col(tok), ngram_range)).drop(tok))


def code_point_length(c) -> Column:
    """Number of Unicode code points (Spark's length counts characters, not UTF-16 units)."""
    return F.length(_col(c)).cast("bigint")
