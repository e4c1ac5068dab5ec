"""Address rules against a literal reading, and decisions carried over links."""

from urllib.parse import urljoin

from lakeload.llm.urls import RULES, judge_urls, page_links, page_verdicts


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[end:]
    for c in "?#":
        path = path.split(c)[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def literal(url):
    host, path = split(url)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_given_pages(spark, data_root):
    tables = str(data_root / "sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    assert {r.page_id: tuple(r)[1:] for r in page_verdicts(spark, tables).collect()} == {i: literal(u) for i, u in urls.items()}


def test_odd_urls(spark):
    urls = [None, "", "no address", "://", "HTTP://WWW.Example.COM/en/1", "http://example.com", "http://example.com?x=/en/", "x://É.net/fr/#a", "a://b.net/es/?u=c://d.com/",
            "http://badexample.com/en/", "http://a..net/fr/", "http://example.com/en/", "http://example.com/en/"]
    pages = spark.createDataFrame([(i // 2 or None, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = judge_urls(pages.select("page_id", "url"), pages.selectExpr("url AS source", "CAST(NULL AS STRING) AS target"), rules(spark)).collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(str((i // 2 or None, *literal(u))) for i, u in enumerate(urls))
    assert page_links(pages.selectExpr("url", "CAST(NULL AS STRING) AS html")).count() == 0
    assert judge_urls(pages.limit(0), pages.selectExpr("url AS source", "url AS target").limit(0), rules(spark)).count() == 0


def test_decisions_follow_links(spark):
    pages = [  # made-up pages
        (1, "http://a.org/1", '<link rel="canonical" href="http://x.net/fr/9?a=1&amp;b=2">'),  # blocked target
        (2, "https://b.org/2#top", "<META http-equiv='refresh' content='0; url=//a.org/1'>"),  # alias of an alias
        (3, "http://c.org/3", '<link href="http://x.net/fr/7" rel=canonical>'),  # blocked, but see 4
        (4, "http://ok.com/4", '<link rel="canonical" href="http://c.org/3">'),  # explicitly allowed
        (5, "http://d.org/5", '<link rel="canonical" href="/6">'), (6, "http://d.org/6", "<p>"), (7, "http://x.net/fr/7", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in judge_urls(table, page_links(table), rules(spark)).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "block"}


def test_relative_links_and_home_pages(spark):
    targets = ["next.html", "../x", "?p=2", "./", "..", "../../../y/./z?u=a://b/../c", "/a/../b", "#top", "http://c.org/1", "a/b/"]
    bases = ["http://a.org/d/e/f.html?q=1", "http://a.org/d/"]
    pages = spark.createDataFrame([(b, f'<link rel="canonical" href="{t}">') for b in bases for t in targets], "url string, html string")
    assert sorted(r.target for r in page_links(pages).collect()) == sorted(urljoin(b, t) for b in bases for t in targets)
    pages = [  # made-up pages
        (1, "http://a.org/d/1", '<link rel="canonical" href="next.html">'), (2, "http://a.org/d/next.html", "<meta http-equiv=refresh content='0; url=../'>"),
        (3, "http://a.org", '<link rel="canonical" href="http://x.net/fr/">'), (4, "http://b.org?p=1", '<link rel="canonical" href="?p=2">')]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: (r.path, r.verdict) for r in judge_urls(table, page_links(table), rules(spark)).collect()}
    assert found == {1: ("/d/1", "block"), 2: ("/d/next.html", "block"), 3: ("", "block"), 4: ("", "allow")}


def test_hosts_of_any_length(spark):
    long = "a." * 50_000
    pages = spark.createDataFrame([(1, f"http://{long}example.com/en/x"), (2, f"http://{long}www.example.com/en/x"), (3, f"http://{long}org/")], "page_id long, url string")
    links = spark.createDataFrame([], "source string, target string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, links, rules(spark)).collect()} == {
        1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: (None, "allow")}
    assert judge_urls(pages, links, rules(spark).limit(0)).where("rule IS NOT NULL").isEmpty()
