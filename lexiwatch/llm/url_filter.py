"""Judge URLs by rules on hosts and paths.

A rule such as ``example.org/es/`` holds for its host and every subdomain, for paths
that start with its path. Each URL is expanded into the host suffixes and path prefixes
that some rule could have, as ``suffix + prefix``. These expressions meet the rules in an
equality join on a short hash prefix; the full digests then confirm a match, and the
longest rule decides. Rules of a lower tier only count where none of a higher tier fits.

A null URL, or one without ``://``, has an empty host and path, which no rule fits.
URLs are judged once each, however many pages share them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiwatch.sources.tables import read_table

#: (host, path, verdict), decided first.
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Hosts that sell or track; they count where no site rule fits.
SPAM_HOSTS = [("casino-win.example.com", "/", "block"), ("cheap-pills.example.com", "/", "block"),
              ("free-bets.example.com", "/", "block"), ("ads-track.example.com", "/", "block")]
#: Hex digits of the digest that the join compares first.
SHORT = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host in lower case, path) of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, *tiers: list[tuple[str, str, str]]) -> DataFrame:
    """Rules (tier, host, path, verdict); the first tier is the strongest."""
    return spark.createDataFrame([(-i, *rule) for i, rules in enumerate(tiers) for rule in rules],
                                 "tier int, host string, path string, verdict string")


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, tier, rule, verdict) for each distinct ``urls.url`` that a rule fits."""
    labels = F.size(F.split("host", "[.]"))
    # what is collected are the shapes of the rules, a few numbers, not the rules
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    host, path = url_parts(F.col("url"))
    expressions = [F.when(F.length("path") >= s.chars,
                          F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
                   for s in shapes] or [F.lit(None).cast("string")]
    expanded = (urls.select("url").where("url is not null").distinct()
                .select("url", host.alias("host"), path.alias("path"))
                .select("url", F.explode(F.array_distinct(F.array_compact(F.array(*expressions)))).alias("e"))
                .select("url", F.sha2("e", 256).alias("digest")))
    known = rules.select("tier", "verdict", F.concat("host", "path").alias("rule")).withColumn(
        "rule_digest", F.sha2("rule", 256))
    short = lambda c: F.substring(c, 1, SHORT)
    best = F.max(F.struct("tier", F.length("rule").alias("chars"), "rule", "verdict"))
    return (expanded.withColumn("short", short("digest")).join(known.withColumn("short", short("rule_digest")), "short")
            .where("digest = rule_digest").groupBy("url").agg(best.alias("best"))
            .select("url", "best.tier", "best.rule", "best.verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    found = judge(pages, rule_table(spark, SITE_RULES, SPAM_HOSTS)).withColumnRenamed("url", "judged")
    host, path = url_parts(F.col("url"))
    return pages.join(found, F.col("url") == F.col("judged"), "left").select(
        "page_id", host.alias("host"), path.alias("path"), F.when(F.col("tier") == 0, F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
