"""Block and allow rules for URLs, found through hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import UPPER, small_or_whole

#: Rules that keep the site filter's decisions: (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Hex digits of a digest that the first, short join compares.
SHORT_DIGITS = 8

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. The longest fitting
    rule wins; of the same rule listed twice, the greater verdict text.

    Each distinct URL is expanded into host suffixes and path prefixes, but only of
    the sizes that occur among the rules, so the expansion is as small as the rules
    allow and misses none. The expressions meet the rules on a short digest prefix
    and then on the full digest.

    A null URL or one without ``://`` has an empty host and path and fits no rule.
    Every input row is kept, repeated ones too; columns of ``pages`` with one of the
    four names are replaced. Empty rules give every page the default.
    """
    known = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.concat("host", "path").alias("rule"),
        "verdict",
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
    )
    shape = known.agg(
        F.count("*").alias("n"), F.collect_set("labels").alias("labels"), F.collect_set("length").alias("lengths")
    ).first()
    sizes = lambda values: F.array(*map(F.lit, sorted(values))).cast("array<int>")
    host, path = F.col("_host"), F.col("_path")
    urls = pages.select(F.col("url").alias("_url")).where("_url IS NOT NULL").distinct()
    urls = urls.select("_url", url_host(F.col("_url")).alias("_host"), url_path(F.col("_url")).alias("_path"))
    suffixes = F.transform(
        F.filter(sizes(shape.labels), lambda n: n <= F.size(F.split(host, r"\."))),
        lambda n: F.call_function("substring_index", host, F.lit("."), -n),
    )
    prefixes = F.transform(
        F.filter(sizes(shape.lengths), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n)
    )
    expressions = (
        urls.where(host != "")
        .select("_url", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("_url", "suffix", F.explode("prefixes").alias("prefix"))
        .select("_url", _digest(F.col("suffix"), F.col("prefix")).alias("digest"))
    )
    short = lambda digest: F.left(digest, F.lit(SHORT_DIGITS))
    fits = (
        expressions.withColumn("short", short(F.col("digest")))
        .join(small_or_whole(known.withColumn("short", short(F.col("rule_digest"))), shape.n), "short")
        .where("digest = rule_digest")
    )
    best = fits.groupBy("_url").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("_best"))
    return (
        pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .join(best, F.col("url") == F.col("_url"), "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_url", "_best")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, winning site rule and verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    judged = judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
