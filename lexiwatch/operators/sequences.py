"""Token vocabulary and fixed-length id sequences for the sequence model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiwatch.functions.text import whitespace_tokens
from lexiwatch.operators.ranking import default_bucket_count, running_totals

PAD, UNK = "<PAD>", "<UNK>"
PAD_ID, UNK_ID = 0, 1


def token_vocabulary(docs: DataFrame, key_col: str, text_col: str, min_freq: int = 1,
                     n_buckets: int | None = None) -> DataFrame:
    """``(token, token_id, freq)``: PAD 0, UNK 1, then tokens by falling count.

    Ties go to the earlier first occurrence (rows by key, tokens in text
    order). The vocabulary has no size cap, so ids come from exact ranks over
    buckets of the ordering (count first, then the key of the first
    occurrence) rather than from a single-partition window.
    """
    toks = docs.where(F.col(text_col).isNotNull()).select(
        key_col, F.posexplode(whitespace_tokens(F.col(text_col))).alias("pos", "token"))
    stats = toks.groupBy("token").agg(
        F.count(F.lit(1)).cast("bigint").alias("freq"),
        F.min(F.struct(F.col(key_col).alias("k"), F.col("pos").alias("p"))).alias("first"))
    reserved = stats.where(F.col("token").isin(PAD, UNK))
    ranked_in = stats.where(~F.col("token").isin(PAD, UNK) & (F.col("freq") >= min_freq))

    spark = docs.sparkSession
    b = n_buckets or default_bucket_count(spark)
    bounds = ranked_in.agg(F.min("first.k").alias("lo"), F.max("first.k").alias("hi")).first()
    if bounds["lo"] is None:
        ordered = ranked_in.withColumn("token_id", F.lit(None).cast("bigint"))
    else:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        width = max(1, -(-(hi - lo + 1) // b))
        key_bucket = F.floor((F.col("first.k") - F.lit(lo)) / F.lit(width))
        # Composite bucket, monotone in (count desc, first key asc).
        bucket = (-F.col("freq")) * F.lit(b + 1) + key_bucket
        ordered = running_totals(ranked_in, part=[], order=[F.desc("freq"), F.col("first.k"), F.col("first.p")],
                                 bucket=bucket.cast("bigint"), ordinal="__rank")
        ordered = ordered.withColumn("token_id", F.col("__rank") + 1)
    spec = spark.createDataFrame([(PAD, PAD_ID), (UNK, UNK_ID)], "token string, token_id bigint")
    fixed = spec.join(reserved.select("token", "freq"), "token", "left").select(
        "token", "token_id", F.coalesce(F.col("freq"), F.lit(0)).cast("bigint").alias("freq"))
    return fixed.unionByName(ordered.select("token", F.col("token_id").cast("bigint"), "freq"))


def encode_sequences(docs: DataFrame, key_col: str, text_col: str, vocab: DataFrame,
                     max_len: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(key, *keep, input_ids)``: the first ``max_len`` token ids, UNK for unknown, right-padded with PAD.

    Tokens beyond ``max_len`` are dropped before the vocabulary lookup.
    """
    toks = docs.select(key_col, F.posexplode(F.slice(whitespace_tokens(F.col(text_col)), 1, max_len))
                       .alias("pos", "token"))
    ids = toks.join(vocab.select("token", "token_id"), "token", "left").select(
        key_col, "pos", F.coalesce(F.col("token_id"), F.lit(UNK_ID)).cast("bigint").alias("__tid"))
    seqs = ids.groupBy(key_col).agg(F.array_sort(F.collect_list(F.struct("pos", "__tid"))).alias("e"))
    body = F.transform(F.coalesce(F.col("e"), F.array().cast("array<struct<pos:int,__tid:bigint>>")),
                       lambda x: x["__tid"])
    padded = F.concat(body, F.array_repeat(F.lit(PAD_ID).cast("bigint"), F.lit(max_len) - F.size(body)))
    return docs.select(key_col, *keep).join(seqs, key_col, "left").select(
        key_col, *keep, padded.alias("input_ids"))
