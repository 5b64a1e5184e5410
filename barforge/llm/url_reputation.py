"""URL filtering by written rules first and by host reputation otherwise.

Reputation is empirical Bayes. Labelled pages give every host a count of pages
and of bad pages. A suffix (``com``) starts from a uniform prior; each
registered domain takes a beta prior centred on its suffix, and each host one
centred on its domain. How strongly a level is pulled to its parent follows
from how much the parent's children differ from one another (method of
moments). A host is blocked when the lower bound of its bad-page rate is above
``max_bad_rate``.

Defined results: a null URL or one without ``://`` has an empty host and path
and is allowed; a host without labelled pages takes its domain's posterior, or
that of its suffix, or the uniform prior; outcomes with null labels are left
out; repeated rows each count and each return a row; without outcomes every
page is judged by the uniform prior and allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second labels that belong to the suffix below a two-letter country code, as in co.uk.
COUNTRY_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def registered_domain(host: Column) -> Column:
    """The last two labels, or three below a suffix such as ``co.uk``."""
    seconds = "|".join(COUNTRY_SECOND_LEVELS)
    long = F.regexp_extract(host, rf"([^.]+\.(?:{seconds})\.[a-z]{{2}})$", 1)
    short = F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)
    return F.when(long != "", long).when(short != "", short).otherwise(host)


def public_suffix(domain: Column) -> Column:
    return F.regexp_replace(domain, r"^[^.]*\.", "")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict. A rule reads ``host/path``; it covers the host's subdomains."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, action in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return rule, verdict


def _posterior(level: DataFrame, parents: DataFrame, key: str, parent: str, max_strength: float) -> DataFrame:
    """Posterior ``(a, b)`` of every ``key`` from its own counts and its parent's posterior mean."""
    rate = F.col("bad") / F.col("n")
    spread = level.groupBy(parent).agg(
        F.count("*").alias("c"), F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * rate * rate).alias("rate2"), F.sum("bad").alias("total_bad"))
    mean = F.col("total_bad") / F.col("total")
    noise = mean * (1 - mean)
    between = F.col("rate2") - F.col("total") * mean * mean - noise * (F.col("c") - 1)
    room = noise * (F.col("total") - F.col("squares") / F.col("total") - (F.col("c") - 1))
    share = F.when((room > 0) & (between > 0), between / room)
    strength = F.when(share.isNull(), F.lit(max_strength)).otherwise(
        F.least(F.greatest(1 / share - 1, F.lit(1.0)), F.lit(max_strength)))
    priors = (parents.join(spread.select(parent, strength.alias("strength")), parent)
              .select(parent, (F.col("a") / (F.col("a") + F.col("b"))).alias("centre"), "strength"))
    return level.join(priors, parent).select(
        key, (F.col("centre") * F.col("strength") + F.col("bad")).alias("a"),
        ((1 - F.col("centre")) * F.col("strength") + F.col("n") - F.col("bad")).alias("b"))


def host_reputation(outcomes: DataFrame, max_strength: float = 200.0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Beta posteriors of the bad-page rate by host, registered domain and suffix.

    ``outcomes`` has ``url`` and ``bad`` (0 or 1), one row per labelled page.
    """
    hosts = (outcomes.where(F.col("bad").isNotNull()).select(url_host(F.col("url")).alias("host"), "bad")
             .where(F.col("host") != "").groupBy("host")
             .agg(F.count("*").cast("double").alias("n"), F.sum("bad").cast("double").alias("bad"))
             .withColumn("domain", registered_domain(F.col("host")))
             .withColumn("suffix", public_suffix(F.col("domain"))))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg((F.sum("bad") + 1).alias("a"),
                                             (F.sum("n") - F.sum("bad") + 1).alias("b"))
    by_domain = _posterior(domains, suffixes, "domain", "suffix", max_strength)
    by_host = _posterior(hosts, by_domain, "host", "domain", max_strength)
    return by_host, by_domain, suffixes


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
               max_bad_rate: float = 0.5, sigmas: float = 2.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the bound behind it, for every page."""
    by_host, by_domain, by_suffix = host_reputation(outcomes)
    host = url_host(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), url_path(F.col("url")).alias("path"))
    judged = (judged.withColumn("domain", registered_domain(F.col("host")))
              .withColumn("suffix", public_suffix(F.col("domain"))))
    for level, table in (("host", by_host), ("domain", by_domain), ("suffix", by_suffix)):
        judged = judged.join(table.select(level, F.struct("a", "b").alias(f"{level}_posterior")), level, "left")
    uniform = F.struct(F.lit(1.0).alias("a"), F.lit(1.0).alias("b"))
    judged = judged.withColumn("posterior", F.coalesce("host_posterior", "domain_posterior", "suffix_posterior",
                                                       uniform))
    a, b = F.col("posterior.a"), F.col("posterior.b")
    mean = a / (a + b)
    bound = mean - sigmas * F.sqrt(mean * (1 - mean) / (a + b + 1))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(bound > max_bad_rate, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, learned).alias("verdict"), mean.alias("bad_rate"),
                         bound.alias("bad_rate_bound"))
