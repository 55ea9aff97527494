"""URL filter: explicit rules first, then an empirical-Bayes reputation of the host.

Pages are labelled by their own content (a page with hardly any readable text
is a failure).  The failures of a host are shrunk towards its registered
domain's rate, that towards its suffix's, and that towards the rate of all
pages, so a host with few pages is judged by its relatives.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.columns import unused_name
from lexitally.llm.shrinkage import lower_bound, prior_moments, shrunk_rate
from lexitally.operators.stats import fits_broadcast
from lexitally.session import materialize
from lexitally.sources.tables import table_path


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


PAGE_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

# Rules become part of the query plan, so a list is kept to what a plan holds well.
MAX_RULES = 1000
# Labels under which countries register domains, as in co.uk, com.mx or or.jp.
COUNTRY_CATEGORIES = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "mil", "ne", "net", "or", "org", "sch")
MIN_READABLE_WORDS = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #``, A-Z lowered; '' without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _name_of(host: Column) -> Column:
    """The host without user, port and final dot."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$|\.(?=(:[0-9]*)?$)", "")


def _is_address(name: Column) -> Column:
    return F.rlike(name, F.lit(r"^([0-9]+(\.[0-9]+){3}|\[.*\])$"))


def _suffix_labels(name: Column) -> Column:
    """2 for a country's category such as co.uk, else 1."""
    registry = rf"(^|\.)({'|'.join(COUNTRY_CATEGORIES)})\.[a-z][a-z]$"
    return F.when(F.rlike(name, F.lit(registry)), 2).otherwise(1)


def suffix_of(host: Column) -> Column:
    """What domains are registered under: the last label or a country's category; '' for an IP address."""
    name = _name_of(host)
    return F.when(_is_address(name), "").when(
        _suffix_labels(name) == 2, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the suffix and the label before it; an IP address is its own.  Ports share it."""
    name = _name_of(host)
    return F.when(_is_address(name), name).when(
        _suffix_labels(name) == 2, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null; equally long ones in list order."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules are supported, got {len(rules)}")
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        answer = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, answer).otherwise(chosen)
    return chosen


def lacks_text(html: Column, min_words: int = MIN_READABLE_WORDS) -> Column:
    """Whether the text outside scripts, styles, comments, navigation and tags has under so many words."""
    plain = F.regexp_replace(F.coalesce(html, F.lit("")),
                             r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.size(F.split(F.trim(F.regexp_replace(plain, r"\s+", " ")), " ")) < min_words


def host_reputation(outcomes: DataFrame, host: str = "host", failed: str = "failed",
                    deviations: float = 2.0) -> DataFrame:
    """Posterior failure rate of every host: host, n, failed, rate, bound.

    ``outcomes`` has a row per labelled page; a null label counts for nothing.
    Pages are counted per host before any shuffle, and domains and suffixes are
    summed from hosts.  ``bound`` is what the rate exceeds by so many standard
    deviations of its posterior.
    """
    known = outcomes.where(F.col(failed).isNotNull())
    hosts = materialize(
        known.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("failed"))
        .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("domain_n"), F.sum("failed").alias("domain_failed"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"),
                                             F.sum("domain_failed").alias("suffix_failed"))

    def prior(groups: DataFrame, n: str, bad: str) -> Column:
        return prior_moments(groups, n, bad).select(F.struct("rate", "strength")).scalar()

    top = prior(suffixes, "suffix_n", "suffix_failed")
    by_domain = prior(domains, "domain_n", "domain_failed")["strength"]
    by_host = prior(hosts, "n", "failed")["strength"]
    rated = suffixes.withColumn("suffix_rate", shrunk_rate(
        F.col("suffix_failed"), F.col("suffix_n"), top["rate"], top["strength"]))
    domains = domains.join(rated, "suffix").withColumn("domain_rate", shrunk_rate(
        F.col("domain_failed"), F.col("domain_n"), F.col("suffix_rate"), by_domain)).select("suffix", "domain", "domain_rate")
    rate = shrunk_rate(F.col("failed"), F.col("n"), F.col("domain_rate"), by_host)
    return (hosts.join(domains, ["suffix", "domain"]).withColumn("rate", rate)
            .withColumn("bound", lower_bound(F.col("rate"), F.col("n"), by_host, deviations))
            .select("host", "n", "failed", "rate", "bound"))


def filter_urls(pages: DataFrame, reputation: DataFrame, rules: list[Rule], max_rate: float = 0.5,
                url: str = "url") -> DataFrame:
    """Add a struct ``url_filter`` (host, path, rule, verdict) to every page.

    A rule decides where one fits; else a host is blocked if the bound of its
    failure rate exceeds ``max_rate``, and allowed if it has no labelled page.
    A null url, or one without ``://``, has an empty host and path.  Repeated
    rows are judged alike; a column named ``url_filter`` is replaced, all others stay.
    """
    helper = unused_name(pages, "_blocked_host")
    blocked = materialize(reputation.where(F.col("bound") > max_rate).select(F.col("host").alias(helper)))
    if fits_broadcast(blocked):
        blocked = F.broadcast(blocked)
    host, path = host_of(F.col(url)), path_of(F.col(url))
    parsed = pages.withColumn("url_filter", F.struct(host.alias("host"), path.alias("path")))
    joined = parsed.join(blocked, F.col("url_filter.host") == F.col(helper), "left")
    found = longest_rule(F.col("url_filter.host"), F.col("url_filter.path"), rules)
    by_host = F.when(F.col(helper).isNotNull(), "block").otherwise("allow")
    return joined.withColumn("url_filter", F.struct(
        "url_filter.*", found["rule"].alias("rule"),
        F.coalesce(found["verdict"], by_host).alias("verdict"))).drop(helper)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    outcomes = pages.select(host_of(F.col("url")).alias("host"), lacks_text(F.col("html")).alias("failed"))
    judged = filter_urls(pages.select("page_id", "url"), host_reputation(outcomes), PAGE_RULES)
    return judged.select("page_id", "url_filter.*")
