"""URL filtering by rules that are found through their rarest literal token.

A rule is a host with its subdomains plus the start of a path (``example.org/es/``) and a verdict.
Running every rule's pattern on every URL does not scale to long rule lists.  Instead each rule is
filed under one token: of the words in its host and of the whole words in its path, the one that the
fewest rules hold.  The tokens of a URL fetch the rules filed under them, and only these run their
regular expression.  All of it is joins and built-in functions.

Rows: a null URL, or one without ``://``, has an empty host and path and fits no rule.  Equal URLs
are judged once.  Of several fitting rules the longest wins, then the first in order of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path start, and what happens to the URLs that they fit.
LANGUAGE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
                  ("com/fr/", "allow"), ("com/de/", "block")]

UPPER, LOWERED = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+"), lambda t: t != ""))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(rest, "(?s)^([^?#]*)", 1)
    host = F.translate(F.regexp_extract(rest, "(?s)^([^/]*)", 1), UPPER, LOWERED)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "(?s)^[^/]*(.*)$", 1), F.lit(""))


def index_rules(rules: DataFrame) -> DataFrame:
    """File each rule (``rule``, ``verdict``) under its rarest token: adds ``token`` and ``pattern``.

    The last word of a path start may go on in the URL, so it is no token unless a sign follows it.
    A rule always has a token, since its host has one.
    """
    host = F.translate(F.regexp_extract("rule", "(?s)^([^/]*)", 1), UPPER, LOWERED)
    path = F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1)
    whole = F.regexp_replace(path, "[0-9A-Za-z\\x{80}-\\x{10FFFF}]+$", "")
    rows = rules.select("rule", "verdict", F.concat(F.lit("(?s)^(?:.*\\.)?\\Q"), host, F.lit("\\E\\n\\Q"), path, F.lit("\\E"))
                        .alias("pattern"), F.explode(_tokens(F.concat_ws("/", host, whole))).alias("token"))
    held_by = rows.groupBy("token").agg(F.count("*").alias("rules"))
    return (rows.join(held_by, "token").groupBy("rule", "verdict", "pattern")
            .agg(F.min(F.struct("rules", "token")).alias("rarest"))
            .select("rule", "verdict", "pattern", F.col("rarest.token").alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of each page: ``page_id, host, path, rule, verdict``.

    ``rule`` is the winning rule or null, and then ``verdict`` is ``default``.  URLs are reduced to
    distinct (host, path) before the rules are fetched, so a host with many pages adds little.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    tokens = (parts.select("host", "path").distinct()
              .select("host", "path", F.explode(_tokens(F.concat_ws("/", "host", "path"))).alias("token")))
    fits = (tokens.join(index_rules(rules), "token")
            .where(F.expr("concat(host, '\\n', path) rlike pattern"))
            .groupBy("host", "path")
            .agg(F.min(F.struct((-F.length("rule")).alias("size"), "rule", "verdict")).alias("best")))
    return parts.join(fits, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the language rules; pages that fit none are allowed."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(LANGUAGE_RULES, "rule string, verdict string"))
