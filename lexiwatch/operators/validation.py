"""Schema checks, label mapping and rule-violation counts before training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiwatch.functions.text import WHITESPACE


class MissingColumnsError(ValueError):
    pass


class UnknownLabelsError(ValueError):
    def __init__(self, values):
        self.values = values
        super().__init__(f"labels outside the mapping: {values!r}")


def require_columns(df: DataFrame, columns, name: str = "input") -> None:
    """Fail, naming every missing column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name} lacks column(s): {', '.join(missing)}")


def is_blank(c: Column) -> Column:
    """Non-null text that is empty after removing all whitespace at both ends."""
    return c.isNotNull() & (F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "") == "")


def canonical_spam_label(c: Column) -> Column:
    """Exact 'ham' becomes 'not_spam'; nothing else is trimmed or case-folded."""
    return F.when(c == "ham", F.lit("not_spam")).otherwise(c)


# Label mapping of the message corpus: canonical label -> numeric class.
SPAM_LABEL_MAP = {"spam": 1.0, "not_spam": 0.0}


def map_labels(c: Column, mapping: dict) -> Column:
    """Mapped float label; null for values outside the mapping (null included)."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, c).cast("float")


def unknown_labels(df: DataFrame, label_col: str, mapping: dict) -> DataFrame:
    """Distinct raw labels the mapping cannot translate, with their row counts."""
    canon = canonical_spam_label(F.col(label_col))
    return df.where(~F.coalesce(canon.isin(list(mapping)), F.lit(False))).groupBy(
        F.col(label_col).alias("label")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def violation_counts(df: DataFrame, group_cols: list[str], text_col: str, label_col: str,
                     label_ok: Column) -> DataFrame:
    """rows, null_text, blank_text, null_label, bad_label per group in one pass."""
    t, y = F.col(text_col), F.col(label_col)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(t.isNull()).cast("bigint").alias("null_text"),
        F.count_if(is_blank(t)).cast("bigint").alias("blank_text"),
        F.count_if(y.isNull()).cast("bigint").alias("null_label"),
        F.count_if(y.isNotNull() & ~label_ok).cast("bigint").alias("bad_label"))
