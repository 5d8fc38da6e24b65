"""URL filter: explicit rules first, then an empirical-Bayes reputation of the host.

Pages that a rule decides are labelled outcomes. A host with few of them borrows
from its registered domain, that from its public suffix, and that from all pages:
each level's rate is a beta prior for the level below. How strongly a level leans
on its prior is estimated from how much rates differ within it. A page that no
rule decides is blocked only when the lower bound of its host's posterior block
rate passes a threshold, so thin evidence never blocks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.llm.text import fold_case
from hirepulse.sources.tables import read_table


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Second-level labels that registries sell names below, as in ``co.uk``.
REGISTRY_LABELS = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}"
LEVELS = ("suffix", "domain", "host")


def split_url(pages: DataFrame) -> DataFrame:
    """page_id, host and path; both parts are empty for a null url or one without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).withColumn(
        "authority", F.regexp_extract("rest", r"^[^/?#]*", 0)
    )
    path = F.regexp_extract(F.expr("substring(rest, length(authority) + 1)"), r"^[^?#]*", 0)
    return parts.select("page_id", fold_case(F.col("authority")).alias("host"), path.alias("path"))


def rule_columns(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def prior_strength(groups: DataFrame) -> float:
    """Pseudo-observations of a level's beta prior, by matching the variance between its groups.

    Groups with the same rate give a strong prior, groups that differ a weak one.
    """
    total = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("within"),
    ).first()
    if not total["n"] or total["k"] < 2:
        return 2.0
    n, rate = float(total["n"]), total["bad"] / total["n"]
    spread, noise = total["within"] - n * rate * rate, rate * (1 - rate)
    room = noise * (n - total["nn"] / n - (total["k"] - 1))
    if noise == 0 or room <= 0:
        return 2.0
    overlap = min(max((spread - noise * (total["k"] - 1)) / room, 0.002), 0.8)
    return 1 / overlap - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior block rate of every host: columns host, n_labelled, block_rate, rate_floor.

    ``outcomes`` has one row a page: host, and bad (1 blocked, 0 allowed, null unlabelled).
    """
    suffix = F.regexp_extract("host", rf"(?:^|\.)({REGISTRY_LABELS}|[^.]*)$", 1)
    domain = F.regexp_extract("host", rf"(?:^|\.)([^.]+\.(?:{REGISTRY_LABELS}|[^.]*)|[^.]*)$", 1)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumns({"suffix": suffix, "domain": domain})
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    rate: Column = F.lit(((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1))
    rated = hosts
    for level in LEVELS[:-1]:
        groups = hosts.groupBy(level).agg(F.sum("n").alias(f"n_{level}"), F.sum("bad").alias(f"bad_{level}"))
        strength = prior_strength(groups.select(F.col(f"n_{level}").alias("n"), F.col(f"bad_{level}").alias("bad")).where("n > 0"))
        rated = rated.join(groups, level)
        rate = (F.col(f"bad_{level}") + strength * rate) / (F.col(f"n_{level}") + strength)
    strength = prior_strength(hosts.where("n > 0"))
    seen = F.col("n") + F.lit(strength)
    mean = (F.col("bad") + strength * rate) / seen
    return rated.select("host", F.col("n").alias("n_labelled"), mean.alias("block_rate"), seen.alias("seen")).select(
        "host", "n_labelled", "block_rate",
        (F.col("block_rate") - 1.645 * F.sqrt(F.col("block_rate") * (1 - F.col("block_rate")) / (F.col("seen") + 1))).alias("rate_floor"),
    )


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, block_above: float = 0.5) -> DataFrame:
    """One row a page: page_id, host, path, rule, verdict, n_labelled, block_rate, rate_floor.

    Needs page_id and url. Pages without a host share the empty host. Repeated rows
    stay and each counts as an outcome; an empty table gives an empty result.
    """
    name, verdict = rule_columns(rules)
    judged = split_url(pages).withColumns({"rule": name, "by_rule": verdict})
    outcomes = judged.select("host", F.when(F.col("by_rule") == "block", 1).when(F.col("by_rule") == "allow", 0).alias("bad"))
    by_method = F.when(F.col("rate_floor") > block_above, "block").otherwise("allow")
    return judged.join(host_reputation(outcomes), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_method).alias("verdict"), "n_labelled", "block_rate", "rate_floor"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page of the crawl by its url."""
    return filter_urls(read_table(spark, data_dir, "pages"))
