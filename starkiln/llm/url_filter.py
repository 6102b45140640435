"""URL filtering by fixed rules and by the reputation of hosts.

A rule names a host with all its subdomains and a path prefix; the longest
fitting rule decides. Other URLs are judged by how often labelled pages of
their host turned out bad. Few pages of a host are labelled, so rates are
shrunk level by level (empirical Bayes): a public suffix towards the overall
rate, a registered domain towards its suffix, a host towards its domain. At
each level the observed counts are binomial with a beta prior whose mean is
the parent's posterior mean and whose strength is estimated from how much the
members of the level differ. A URL is blocked when the lower bound of its
host's posterior bad rate exceeds a limit.

A null URL or one without "://" has an empty host and path. It fits no rule
and is judged by the overall rate. Pages without a label count for nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.lookup import lookup_join

MAX_BAD_RATE = 0.5
BOUND_Z = 1.645  # one-sided 95 %
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Suffixes of two labels under which domains are registered.
WIDE_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.in", "co.nz", "com.cn", "co.za")


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str  # allow or block

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path) of a URL; both empty without "://"."""
    at = F.instr(url, "://")
    after = F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """(text, verdict) of the longest rule that fits, both null without one."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, F.lit(rule.text)).otherwise(text)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def host_levels(host: Column) -> tuple[Column, Column]:
    """(registered domain, public suffix) of a host."""
    last_two = F.substring_index(host, ".", -2)
    wide = last_two.isin(*WIDE_SUFFIXES)
    return (
        F.when(wide, F.substring_index(host, ".", -3)).otherwise(last_two),
        F.when(wide, last_two).otherwise(F.substring_index(host, ".", -1)),
    )


def _shrink(level: DataFrame, prior: Column) -> DataFrame:
    """Add the beta posterior (a, b) of each member given its prior mean.

    The prior's strength comes from the members' spread around their prior
    means: chi-square above its expectation, over the counts, estimates the
    correlation inside a member; its inverse, less one, is the strength. It is
    kept between 1 and 1000, also where one member leaves no spread.
    """
    level = level.withColumn("_prior", F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), prior)))
    p, n, k = F.col("_prior"), F.col("n"), F.col("bad")
    spread = F.sum(F.pow(k - n * p, 2) / (n * p * (1 - p))) - F.count(F.lit(1))
    correlation = F.try_divide(spread, F.sum(n) - F.count(F.lit(1)))
    strength = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), F.try_divide(F.lit(1.0), F.greatest(correlation, F.lit(1e-6))) - 1))
    found = F.coalesce(level.agg(strength).scalar(), F.lit(1.0))
    return level.withColumn("a", k + found * p).withColumn("b", n - k + found * (1 - p)).drop("_prior")


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Beta posteriors per host, domain and suffix, and overall, from (host, bad) rows.

    `bad` is 1 for a bad page and 0 for a good one; rows with a null or without
    a host are left out.
    """
    domain, suffix = host_levels(F.col("host"))
    hosts = (
        outcomes.filter(F.col("bad").isNotNull() & (F.col("host") != ""))
        .groupBy("host")
        .agg(F.sum("bad").cast("double").alias("bad"), F.count(F.lit(1)).cast("double").alias("n"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "n")
        .checkpoint(eager=True)
    )
    totals = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    overall = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"), F.coalesce(F.sum("n"), F.lit(0.0)).alias("n"))
    overall = overall.select((F.col("bad") + 1).alias("a"), (F.col("n") - F.col("bad") + 1).alias("b"))
    suffixes = _shrink(hosts.groupBy("suffix").agg(*totals), overall.select(F.col("a") / (F.col("a") + F.col("b"))).scalar())
    suffixes = suffixes.select("suffix", "a", "b").checkpoint(eager=True)

    def under(level: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        means = parent.select(key, (F.col("a") / (F.col("a") + F.col("b"))).alias("_mean"))
        joined = lookup_join(level, means, key)
        return _shrink(joined, F.col("_mean")).drop("_mean")

    domains = under(hosts.groupBy("domain", "suffix").agg(*totals), suffixes, "suffix").select("domain", "a", "b")
    domains = domains.checkpoint(eager=True)
    return {"overall": overall, "suffix": suffixes, "domain": domains, "host": under(hosts, domains, "domain").select("host", "a", "b").checkpoint(eager=True)}


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[Rule], url_col: str = "url", max_bad_rate: float = MAX_BAD_RATE, z: float = BOUND_Z
) -> DataFrame:
    """Add host, path, rule, verdict, bad_rate and bad_rate_bound to `pages`, replacing columns of these names.

    `outcomes` holds (host, bad) of labelled pages. A host without labelled
    pages takes the posterior of its domain, suffix or of all pages.
    """
    host, path = split_url(F.col(url_col))
    judged = pages.drop("host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound").withColumns({"host": host, "path": path})
    rule, rule_verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    reputation = host_reputation(outcomes)
    domain, suffix = host_levels(F.col("host"))
    # Each distinct host is judged once; the pages then join one row per host.
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("_pages")).withColumns({"domain": domain, "suffix": suffix})
    for level in ("host", "domain", "suffix"):
        hosts = lookup_join(hosts, reputation[level].select(level, F.struct("a", "b").alias(f"_{level}")), level, how="left")
    everyone = reputation["overall"].select(F.struct("a", "b")).scalar()
    hosts = hosts.withColumn("_beta", F.coalesce("_host", "_domain", "_suffix", everyone))
    a, b = F.col("_beta.a"), F.col("_beta.b")
    mean = a / (a + b)
    deviation = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    hosts = hosts.select(F.col("host"), mean.alias("bad_rate"), F.greatest(F.lit(0.0), mean - z * deviation).alias("bad_rate_bound"))
    method = F.when(F.col("bad_rate_bound") > max_bad_rate, F.lit("block")).otherwise(F.lit("allow"))
    return (
        lookup_join(judged, hosts.checkpoint(eager=True), "host", how="left")
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(rule_verdict, method))
    )
