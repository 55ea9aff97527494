"""URL parts, rule precedence and reputation of hosts with few and many pages."""

from pyspark.sql import functions as F

from lexitally.llm.url_reputation import PAGE_RULES, domain_of, filter_urls, host_of, host_reputation, path_of, suffix_of


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut], rest[cut:]
    for stop in "?#":
        path = path.split(stop, 1)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


URLS = [None, "", "no scheme", "http://A.Example.com", "http://a.example.com/en/1?x=/es/", "x://É.net/fr/#a", "a://b://c/d",
        "http://h?q=://z/", "https://www.example.com/en/2", "https://example.com/en", "https://myexample.com/en/3",
        "http://n.net/es/1", "http://n.net/de/1", "http://a\nb.org/x\ny?z", "http://net/fr/1"]


def test_parts_and_rules(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string").withColumn("host", F.lit(0))
    none = spark.createDataFrame([], "host string, failed boolean")
    got = {r.page_id: r.url_filter for r in filter_urls(df, host_reputation(none), PAGE_RULES).collect()}
    for i, url in enumerate(URLS):
        host, path = plain_parts(url)
        fits = [r for r in PAGE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert tuple(got[i]) == (host, path, best and best.host + best.path, best.verdict if best else "allow"), url


def test_small_hosts_lean_on_their_domain(spark):
    rows = [(f"s{i}.bad.org", True) for i in range(40) for _ in range(20)] + [("new.bad.org", True)]
    rows += [(f"s{i}.good.org", False) for i in range(40) for _ in range(20)] + [("new.good.org", True), (None, False), ("x.org", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert got["new.bad.org"].rate > 0.9 > 0.6 > got["new.good.org"].rate
    assert got["s1.bad.org"].bound > 0.5 > got["new.good.org"].bound
    assert "x.org" not in got and got[""].n == 1


DOMAINS = {
    "a.b.co.uk": ("b.co.uk", "co.uk"), "x.y.com.mx": ("y.com.mx", "com.mx"), "co.kr": ("co.kr", "co.kr"), "a.b.org": ("b.org", "org"),
    "org": ("org", "org"), "": ("", ""), "a.b.org:8080": ("b.org", "org"), "me:pw@a.b.org.:80": ("b.org", "org"), "acom.de": ("acom.de", "de"),
    "10.1.0.7": ("10.1.0.7", ""), "93.2.0.7:81": ("93.2.0.7", ""), "[2001:db8::1]:81": ("[2001:db8::1]", ""), "1.2.3.4.org": ("4.org", "org")}


def test_registered_domain(spark):
    df = spark.createDataFrame([(h,) for h in DOMAINS], "h string")
    assert {r[0]: (r[1], r[2]) for r in df.select("h", domain_of(F.col("h")), suffix_of(F.col("h"))).collect()} == DOMAINS
    urls = spark.createDataFrame([("HTTP://X/y",)], "u string").select(host_of(F.col("u")), path_of(F.col("u"))).first()
    assert tuple(urls) == ("x", "/y")


def test_columns_of_the_caller_stay(spark):
    pages = spark.createDataFrame([("http://bad.org/", 1, 2, 3, 4)], "url string, host int, _host int, _blocked_host int, bound int")
    reputation = spark.createDataFrame([("bad.org", 0.9)], "host string, bound double")
    row = filter_urls(pages, reputation, PAGE_RULES).first()
    assert tuple(row)[:5] == ("http://bad.org/", 1, 2, 3, 4) and row.url_filter.verdict == "block"
