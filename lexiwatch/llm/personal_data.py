"""Find personal data: wide candidate generators, then boosted trees that choose.

Expressions propose spans that may overlap: e-mail and IP addresses, card and telephone
numbers, and looser look-alikes of them. Matches that also pass their kind's check (number
of digits, Luhn sum, size of the parts) are always reported. They serve as examples, with
the matches that failed as counterexamples, for gradient-boosted trees over the format of a
span and the text around it. The trees judge every other candidate; its probability must
reach a threshold that is set for the wanted precision on examples held out from training.

The trees are fitted and the threshold is set on all examples; those with equal features are one
row with a weight. Without examples of both sorts no look-alike is reported. Null and empty texts have no spans. Spans count code
points, end exclusive, and are ordered by kind and start.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiwatch.llm.common import documents, stored, text_or_empty

#: Kinds that are always reported when their check passes, in their order of report.
#: A match never starts inside a run of characters that it could have started before,
#: which keeps the search linear in very long runs; \G allows it right after a match.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser forms that only the trees can confirm.
LOOSE = {
    "email_spelt": r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone_local": r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Words that announce personal data, looked for shortly before a span.
CUES = r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|card|account|address)\b"
CONTEXT_CHARS = 24


def candidates(text: Column) -> Column:
    """Array of (kind, gap, value, before, after) for each match of a generator; ``gap`` is
    the number of characters between it and the previous match of its kind."""
    found = []
    has_digit, has_at = text.rlike("[0-9]"), F.contains(text, F.lit("@")) | text.rlike(r"[(\[]at[)\]]")
    for kind, pattern in (CHECKED | LOOSE).items():
        gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        spans = F.zip_with(F.arrays_zip(gaps, F.slice(gaps, F.lit(2), F.size(gaps))), values, lambda g, v: F.struct(
            F.lit(kind).alias("kind"), F.length(g["0"]).alias("gap"), v.alias("value"),
            F.right(g["0"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(g["1"], F.lit(1)).alias("after")))
        found.append(F.when(has_at if kind.startswith("email") else has_digit,
                            F.filter(spans, lambda s: s["value"].isNotNull())))
    return F.flatten(F.array_compact(F.array(*found)))


def _digits(value: str = "value") -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_valid() -> Column:
    """Whether a match of a checked kind passes its check; null for looser kinds."""
    n = F.length(_digits())
    parts = F.transform(F.split("value", r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", n.between(13, 19) & F.call_function("luhn_check", _digits()))
            .when(F.col("kind") == "phone", n.between(9, 15)))


#: What the trees see of a span: its format, and the text beside it.
FEATURES = {
    "digits": lambda: F.length(_digits()),
    "letters": lambda: F.length(F.regexp_replace("value", "[^A-Za-z]", "")),
    "others": lambda: F.length(F.regexp_replace("value", "[A-Za-z0-9]", "")),
    "dots": lambda: F.length(F.regexp_replace("value", "[^.]", "")),
    "groups": lambda: F.size(F.split("value", "[^0-9]+")),
    "longest_group": lambda: F.array_max(F.transform(F.split("value", "[^0-9]+"), F.length)),
    "luhn": lambda: F.call_function("luhn_check", _digits()).cast("int"),
    "at": lambda: F.col("value").rlike("@|[(\\[]at").cast("int"),
    "cue": lambda: F.col("before").rlike(CUES).cast("int"),
    "inside_word": lambda: (F.col("before").rlike(r"[\p{L}0-9_]$") | F.col("after").rlike(r"[\p{L}0-9_]")).cast("int"),
    "quoted": lambda: F.col("before").rlike("[\"'=:]\\s?$").cast("int"),
}


def weighted_examples(featured: DataFrame, names: list[str]) -> DataFrame:
    """All spans whose check gave a verdict: ``weight`` counts those that agree in features, label and ``held_out``."""
    held_out = F.pmod(F.xxhash64("value", "before", "after"), F.lit(4)) == 0
    keys = [*names, "label", "held_out"]
    return featured.where("valid is not null").select(
        *names, F.col("valid").cast("double").alias("label"), held_out.alias("held_out")).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("weight")).orderBy(*keys)


def choose(spans: DataFrame, precision: float = 0.98) -> DataFrame:
    """Add ``chosen`` to ``spans`` (kind, value, before, after, valid)."""
    names = [f"f_{n}" for n in FEATURES]
    featured = spans.select("*", *[F.coalesce(f().cast("double"), F.lit(0.0)).alias(n) for n, f in zip(names, FEATURES.values())])
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    held_out = F.col("held_out")
    examples = assembler.transform(stored(weighted_examples(featured, names), "pii_examples"))
    sorts = examples.where(~held_out).agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if sorts.low is None or sorts.low == sorts.high:
        return spans.withColumn("chosen", F.coalesce("valid", F.lit(False)))
    model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="weight").fit(examples.where(~held_out))
    chance = F.round(vector_to_array("probability")[1], 4)
    # the lowest threshold at which held-out examples above it are right often enough
    tested = model.transform(examples.where(held_out)).groupBy(chance.alias("p")).agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right"))
    above = Window.orderBy(F.desc("p"))
    cut = (tested.select("p", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"))
           .where(F.col("precision") >= precision).agg(F.min("p")).first()[0])
    scored = model.transform(assembler.transform(featured))
    likely = chance >= F.lit(cut if cut is not None else 2.0)
    return scored.select(*spans.columns, F.coalesce("valid", likely).alias("chosen"))


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); a span is (kind, start, end)."""
    order = {k: i for i, k in enumerate(CHECKED | LOOSE)}
    rows = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                              candidates(text_or_empty()).alias("found")), "pii_candidates")
    each = rows.where(F.size("found") > 0).select("row", F.posexplode("found").alias("at", "s")).select("row", "at", "s.*")
    upto = F.sum(F.col("gap") + F.length("value")).over(Window.partitionBy("row", "kind").orderBy("at"))
    placed = each.select("row", "kind", "value", "before", "after", upto.alias("end"), is_valid().alias("valid"))
    rank = F.element_at(F.create_map(*[F.lit(x) for kv in order.items() for x in kv]), F.col("kind"))
    span = F.struct(rank.alias("rank"), (F.col("end") - F.length("value")).alias("start"), "end", "kind")
    chosen = choose(placed, **options).where("chosen").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    spans = F.transform(F.coalesce("spans", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(chosen, "row", "left").select("doc_id", spans.alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the checked kinds, a digest of their spans, all spans."""
    found = find_personal_data(documents(spark, data_dir))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in CHECKED]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts,
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*CHECKED))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
