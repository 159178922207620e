"""URL filtering by allow and block rules and by host reputation.

Reputation is an empirical-Bayes estimate of how often a host's pages are bad.
Labelled pages are counted per host, registered domain and suffix. Each level's
rate is shrunk towards the level above by a beta prior whose weight is fitted to
how much rates at that level really differ, so a host with few labelled pages
is judged mostly by its domain. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.session import save_step

#: Suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                      "co.in", "com.br", "com.cn", "com.tr", "com.mx", "co.za", "co.kr")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The suffix of a host name and the label before it, without user name or port."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:\d*$", ""), r"\.")
    numeric = host.rlike(r"^[0-9.]+(:\d*)?$|\[")
    length = F.when(F.concat_ws(".", F.slice(labels, -2, 2)).isin(list(suffixes)), 3).otherwise(2)
    return F.when(numeric | (F.size(labels) <= length), F.concat_ws(".", labels)).otherwise(
        F.concat_ws(".", F.slice(labels, -length, length)))


def domain_suffix(domain: Column) -> Column:
    """A registered domain without its first label; a single label or a numeric address stands for itself."""
    return F.when(domain.rlike(r"^[0-9.]+$|^[^.]*$|\["), domain).otherwise(F.regexp_replace(domain, r"^[^.]*\.", ""))


def _shrunk(counts: DataFrame) -> DataFrame:
    """Posterior of each group of ``n`` pages, ``bad`` of them, given its ``prior`` rate.

    The prior's weight comes from the method of moments: the spread of group
    rates around their priors, less what sampling alone explains. It is common to
    the level and lies between 1 and 10,000 pages.
    """
    p, n = F.col("prior"), F.col("n")
    spread, sampling, repeated = counts.filter("n > 0").agg(
        F.sum(n * F.pow(F.col("bad") / n - p, 2)), F.sum(p * (1 - p)), F.sum((n - 1) * p * (1 - p))).first()
    alike = (spread - sampling) / repeated if repeated else 1.0
    weight = max(1 / min(max(alike, 1e-4), 1.0) - 1, 1.0)
    return (counts.withColumn("alpha", F.col("bad") + weight * p)
            .withColumn("beta", n - F.col("bad") + weight * (1 - p))
            .withColumn("rate", F.col("alpha") / (F.col("alpha") + F.col("beta"))))


def host_reputation(outcomes: DataFrame, hosts: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, n, bad, rate, lower, overall``: how often pages of each host are bad.

    ``outcomes`` has ``host`` and ``bad`` (true or false; null rows are skipped).
    ``hosts`` lists the hosts to judge; those without labelled pages get their
    domain's rate, or their suffix's. ``lower`` is the bound that the true rate
    exceeds with a probability of about 95% (normal approximation of the beta
    posterior; ``z`` sets the level), ``overall`` the rate of all pages together.
    Without any outcome all rates are one half.
    """
    pages = outcomes.filter(F.col("bad").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("bad"))
    known = save_step(
        hosts.select("host").distinct().join(pages, "host", "full")
        .select("host", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", domain_suffix(F.col("domain"))), "hosts")
    domains = known.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    overall = F.lit((bad + 0.5) / (n + 1))
    suffix_rates = _shrunk(suffixes.withColumn("prior", overall))
    domain_rates = _shrunk(domains.join(suffix_rates.select("suffix", F.col("rate").alias("prior")), "suffix"))
    rated = _shrunk(known.join(domain_rates.select("domain", F.col("rate").alias("prior")), "domain"))
    total = F.col("alpha") + F.col("beta")
    deviation = F.sqrt(F.col("alpha") * F.col("beta") / (total * total * (total + 1)))
    return rated.select("host", "n", "bad", "rate", F.greatest(F.col("rate") - z * deviation, F.lit(0.0)).alias("lower"),
                        overall.alias("overall"))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str], id_col: str = "page_id",
                url_col: str = "url", max_bad_rate: float = 0.5, max_lift: float = 2.0,
                z: float = 1.645) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_lower``.

    A fitting rule decides; otherwise a page is blocked when its host's rate of
    bad pages is, even at the lower posterior bound, above ``max_bad_rate`` or
    above ``max_lift`` times the rate of all pages.
    ``outcomes`` has ``url`` and ``bad``. Null urls and urls without ``://`` have
    an empty host and path and are judged by that host's record. Repeated pages
    stay repeated; columns other than the id and the url are ignored.
    """
    located = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labelled = outcomes.select(url_host(F.col("url")).alias("host"), "bad")
    rated = host_reputation(labelled, located, z).select(
        "host", F.col("rate").alias("bad_rate"), F.col("lower").alias("bad_rate_lower"), "overall")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.lit(None).cast("string")
    for name, verdict in rules.items():
        by_rule = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(by_rule)
    limit = F.least(F.lit(max_bad_rate), max_lift * F.col("overall"))
    by_rate = F.when(F.col("bad_rate_lower") > limit, "block").otherwise("allow")
    return (located.join(rated, "host").withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(by_rule, by_rate))
            .select(id_col, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_lower"))
