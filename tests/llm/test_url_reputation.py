"""URL parts, rules and host reputation on made-up urls."""

from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.url_reputation import (domain_suffix, filter_urls, host_reputation, matching_rule, registered_domain,
                                         url_host, url_path)

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_parts_and_rules_of_urls(spark):
    rows = [("https://WWW.Example.NET/en/1?x=/de/#y", "www.example.net", "/en/1", "example.net/en/"),
            ("https://example.net", "example.net", "", None), ("x://a.net/", "a.net", "/", "net/"),
            ("http://badexample.net/en/", "badexample.net", "/en/", "net/"), ("http://example.com?u=http://b.net/", "example.com", "", None),
            ("http://É.org/fr/", "É.org", "/fr/", "org/fr/"), ("example.net/en/", "", "", None), (None, "", "", None), ("", "", "", None),
            ("http://a\nb/c\nd", "a\nb", "/c\nd", None), ("http://" + "a" * 50_000 + ".net/x", "a" * 50_000 + ".net", "/x", "net/")]
    urls = spark.createDataFrame([(r[0],) for r in rows], "url string").select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"))
    found = urls.select("url", "h", "p", matching_rule(urls.h, urls.p, RULES).alias("r")).collect()
    assert [tuple(r) for r in found] == rows


def test_registered_domains_and_suffixes(spark):
    rows = [("a.b.example.com", "example.com", "com"), ("x.shop.co.uk", "shop.co.uk", "co.uk"), ("co.uk", "co.uk", "uk"),
            ("user@m.example.com:80", "example.com", "com"), ("10.0.0.1:80", "10.0.0.1", "10.0.0.1"), ("localhost", "localhost", "localhost"),
            ("", "", "")]
    hosts = spark.createDataFrame([(r[0],) for r in rows], "h string").select("h", registered_domain(F.col("h")).alias("d"))
    assert [tuple(r) for r in hosts.select("h", "d", domain_suffix(hosts.d)).collect()] == rows


def test_few_pages_are_judged_by_their_domain(spark):
    outcomes = [("a.bad.com", True)] * 90 + [("a.bad.com", False)] * 10 + [("a.good.com", False)] * 95 + [("a.good.com", True)] * 5
    outcomes += [("b.bad.com", False), ("b.good.com", True), ("a.good.com", None)]
    hosts = spark.createDataFrame([(h,) for h in ("new.bad.com", "new.good.com", "b.bad.com", "b.good.com", "other.org")], "host string")
    found = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean"), hosts).collect()}
    assert found["a.bad.com"].rate > found["new.bad.com"].rate > 0.6 > 0.4 > found["new.good.com"].rate > found["a.good.com"].rate
    assert found["b.bad.com"].rate > found["b.good.com"].rate
    assert found["a.good.com"].n == 100 and all(r.lower <= r.rate for r in found.values())
    assert 0.3 < found["other.org"].rate < 0.7


def test_verdicts_of_odd_rows(spark):
    bad = [("http://spam.example/1", True)] * 200
    pages = spark.createDataFrame([(1, "http://spam.example/x", "h"), (1, "http://spam.example/x", "h"), (2, None, None), (None, "http://q.net/", "")],
                                  "page_id long, url string, host string")
    outcomes = spark.createDataFrame([*bad, ("http://fine.example/", False), (None, False)], "url string, bad boolean")
    found = sorted((str(r.page_id), r.verdict) for r in filter_urls(pages, outcomes, RULES).collect())
    assert found == [("1", "block"), ("1", "block"), ("2", "allow"), ("None", "block")]
    assert {r.verdict for r in filter_urls(pages, outcomes.limit(0), {}).collect()} == {"allow"}
    assert filter_urls(pages.limit(0), outcomes, RULES).count() == 0


def test_hosts_far_above_the_overall_rate_are_blocked(spark):
    outcomes = [(f"http://h{host}.example/{i}", i < (80 if host == 0 else 2)) for host in range(20) for i in range(200)]
    pages = spark.createDataFrame([(host, f"http://h{host}.example/x") for host in range(20)], "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame(outcomes, "url string, bad boolean"), {})
    assert [r.page_id for r in found.filter("verdict = 'block'").collect()] == [0]


def plain_posteriors(counts: dict[str, tuple[int, int]], parents: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Posterior rate and lower bound of each name from its ``(pages, bad pages)`` and its parent's rate."""
    seen = {k: (n, bad, parents[k]) for k, (n, bad) in counts.items()}
    spread = sum(n * (bad / n - p) ** 2 for n, bad, p in seen.values() if n)
    sampling = sum(p * (1 - p) for n, _, p in seen.values() if n)
    repeated = sum((n - 1) * p * (1 - p) for n, _, p in seen.values() if n)
    alike = min(max((spread - sampling) / repeated if repeated else 1.0, 1e-4), 1.0)
    weight = max(1 / alike - 1, 1.0)
    result = {}
    for name, (n, bad, p) in seen.items():
        a, b = bad + weight * p, n - bad + weight * (1 - p)
        result[name] = a / (a + b), max(a / (a + b) - 1.645 * (a * b / ((a + b) ** 2 * (a + b + 1))) ** 0.5, 0.0)
    return result


def test_given_hosts_are_judged_by_their_pages_alone(spark, sf001):
    outcomes = jobs.page_outcomes(jobs.load(spark, sf001, "pages")).select(url_host(F.col("url")).alias("host"), "bad").collect()
    hosts = {}
    for r in outcomes:
        n, bad = hosts.get(r.host, (0, 0))
        hosts[r.host] = n + (r.bad is not None), bad + bool(r.bad)

    def joined(counts, parent):
        total = {}
        for name, (n, bad) in counts.items():
            a, b = total.get(parent[name], (0, 0))
            total[parent[name]] = a + n, b + bad
        return total

    names = spark.createDataFrame([(h,) for h in hosts], "h string").select("h", registered_domain(F.col("h")).alias("d"))
    of_host = {r.h: r.d for r in names.collect()}
    of_domain = {r.d: r.s for r in names.select("d", domain_suffix(F.col("d")).alias("s")).collect()}
    domains = joined(hosts, of_host)
    suffixes = joined(domains, of_domain)
    overall = (sum(bad for _, bad in hosts.values()) + 0.5) / (sum(n for n, _ in hosts.values()) + 1)
    by_suffix = plain_posteriors(suffixes, dict.fromkeys(suffixes, overall))
    by_domain = plain_posteriors(domains, {d: by_suffix[of_domain[d]][0] for d in domains})
    expected = plain_posteriors(hosts, {h: by_domain[of_host[h]][0] for h in hosts})
    found = jobs.url_verdicts(spark, sf001).collect()
    assert len(found) == len(outcomes)
    for r in found:
        rate, lower = expected[r.host]
        assert abs(r.bad_rate - rate) < 1e-9 and abs(r.bad_rate_lower - lower) < 1e-9
        blocked = r.bad_rate_lower > min(0.5, 2 * overall)
        assert r.verdict == (jobs.URL_RULES[r.rule] if r.rule else "block" if blocked else "allow")
