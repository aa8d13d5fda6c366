"""URL filtering with fixed host and path rules, and association rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableflow.llm.shared import saved

BLOCKED = "label=block"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part between host and query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.com/en/``) that fits, else null.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: its domain at every level, and path parts that are not mere numbers."""
    labels = F.split(host, "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    parts = F.filter(F.split(F.lower(path), "[/._-]+"), lambda p: (p != "") & ~p.rlike("^[0-9]+$"))
    return F.array_distinct(F.concat(domains, F.transform(parts, lambda p: F.concat(F.lit("path="), p))))


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """``needs, confidence``: token sets that mark bad URLs.

    ``labelled`` has ``tokens`` and ``bad``. FP-growth finds the token
    combinations that at least the share ``support`` of the URLs hold; those
    stay that are followed by a bad label with at least ``confidence``.
    """
    baskets = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(F.col("antecedent").alias("needs"), "confidence")


def url_verdicts(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url",
    support: float = 0.002, confidence: float = 0.5,
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, confidence``.

    ``rules`` are pairs of a verdict and a host with path; the longest that fits
    decides. Other pages are blocked if a mined rule matches, else allowed.
    ``labelled`` has the columns ``url`` and ``bad``; without bad or without
    good URLs nothing is mined. A null URL has neither host nor path.

    Rules are looked up through an inverted index that files each under one of
    its tokens. Pages with equal tokens are looked up once.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    verdicts = F.lit(None).cast("string")
    for verdict, rule in rules:
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    parsed = (
        pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [r for _, r in rules]))
        .withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path"))))
    )
    known = labelled.where(F.col("url").isNotNull() & F.col("bad").isNotNull()).select(url_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "bad")
    index = saved(mined_rules(known, support, confidence), "url-rules").withColumn("token", F.element_at("needs", 1))
    kinds = parsed.where("rule is null").select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    matched = kinds.join(index, "token").where(F.size(F.array_except("needs", "tokens")) == 0).groupBy("tokens").agg(F.max("confidence").alias("confidence"))
    mined = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return (
        parsed.join(matched, "tokens", "left")
        .withColumn("confidence", F.when(F.col("rule").isNull(), F.col("confidence")))
        .select("page_id", "host", "path", "rule", F.coalesce(verdicts, mined).alias("verdict"), "confidence")
    )
