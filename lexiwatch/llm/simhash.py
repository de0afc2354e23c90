"""Near duplicates by SimHash, with a grid over bit counts in place of all pairs.

A document's fingerprint has a bit set where most of its shingle hashes have it set.
Cut into 16 segments of four bits, a fingerprint becomes a point: its number of set
bits per segment. The Manhattan distance of two points is never more than the number
of differing bits, so fingerprints within two bits lie within distance two of each
other in this grid. Each fingerprint enters its own cell and those one step away, which
makes every such pair meet in a cell. Cells with one visitor are dropped.

What is left is verified exactly, without writing out pairs. Two fingerprints differ in
at most two bits just when some 64-bit value is at most one bit away from both. In a
shared cell each visitor lists the values of that cell at most one bit away from it;
visitors that list the same value are linked.

Null and empty texts have fingerprint zero and link like any other. Documents with
equal fingerprints always share a component. Null ids take part, and a component has a
null id only if no member has an id. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, keep_rows, row_key, stored, text_or_empty
from lexiwatch.llm.components import connected_components

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEGMENTS, SEGMENT_BITS = 16, 4
#: Hashes whose bits are counted at a time, which bounds the memory of a very long text.
BLOCK = 1 << 16


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of one text as a signed 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = np.array(hashes[i:i + BLOCK], dtype=">u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _cell(value: Column) -> Column:
    """The grid point of a fingerprint: three bits of a long for each segment's count."""
    cell = F.lit(0).cast("bigint")
    for s in range(SEGMENTS):
        bits = F.shiftrightunsigned(value, SEGMENT_BITS * s).bitwiseAND(F.lit(15))
        cell = cell + F.shiftleft(F.bit_count(bits).cast("bigint"), 3 * s)
    return cell


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect just those distinct ``prints`` (print) that are joined
    by steps of at most two differing bits."""
    flips = F.array(*[F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64)])
    # one row per cell that a fingerprint can enter: its own, or one more or less in a segment
    steps = [F.lit(0).cast("bigint")]
    for s in range(SEGMENTS):
        count = F.bit_count(F.shiftrightunsigned("print", SEGMENT_BITS * s).bitwiseAND(F.lit(15)))
        unit = 1 << (3 * s)
        steps += [F.when(count < SEGMENT_BITS, F.lit(unit)), F.when(count > 0, F.lit(-unit))]
    visits = (prints.select("print", _cell(F.col("print")).alias("own"), F.explode(F.array_compact(F.array(*steps))).alias("step"))
              .select("print", (F.col("own") + F.col("step")).alias("cell")))
    shared = visits.groupBy("cell").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low < high")
    candidates = stored(visits.join(shared.select("cell"), "cell", "left_semi"), "simhash_cells")
    near = F.concat(F.array("print"), F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit)))
    values = (candidates.groupBy("print").agg(F.collect_set("cell").alias("cells"))
              .select("print", F.explode(F.filter(near, lambda v: F.array_contains("cells", _cell(v)))).alias("value")))
    return _stars(values)


def _stars(values: DataFrame) -> DataFrame:
    """Link all fingerprints that list a value to the smallest of them."""
    lowest = values.groupBy("value").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b")
    return (values.join(lowest.select("value", "a"), "value").where(F.col("print") != F.col("a"))
            .select("a", F.col("print").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, print, component_id) and the row's key for every row of ``docs`` (doc_id, text).

    Fingerprints within two bits are linked; ``component_id`` is the smallest id that can
    be reached over such links.
    """
    rows = stored(docs.select("doc_id", *row_key(), fingerprint(text_or_empty(), shingle).alias("print")), "simhash")
    by_print = stored(rows.groupBy("print").agg(F.min("doc_id").alias("low_id")), "simhash_prints")
    groups = connected_components(near_links(by_print.select("print")))
    labelled = by_print.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    lowest = labelled.groupBy("component").agg(F.min("low_id").alias("component_id"))
    names = labelled.join(lowest, "component").select("print", "component_id", "component")
    return rows.join(names, "print")


def without_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` from each component, the one with the smallest id."""
    found = near_duplicates(docs, shingle)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component").agg(
        F.min(F.struct("__text", "__id", "__no_id")).alias("row"))
    return keep_rows(docs, first.select("row.*"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of three-word shingles and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
