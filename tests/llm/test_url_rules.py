import random
import re

from tradecast.llm.url_rules import judge_urls

LABELS, PARTS = ["org", "com", "example", "www", "a", "ab"], ["", "/", "/e", "/en", "/en/", "/en/1", "/é"]


def plain(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_rules_equal_a_direct_comparison(spark):
    rng = random.Random(3)
    name = lambda: ".".join(rng.choice(LABELS) for _ in range(rng.randrange(1, 4)))
    rules = [(rng.choice(["allow", "block"]), name(), rng.choice(PARTS) + rng.choice(["", "x"])) for _ in range(60)]
    urls = [f"https://{name()}{rng.choice(PARTS)}{rng.choice(['', 'x', '?q=/en', '#a', '2'])}" for _ in range(500)]
    urls += [None, "", "org/en", "http://", "HTTP://WWW.Example.ORG/en/12", "a://b://org/", "http://org\n/en"] + urls[:50]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == plain(url, rules), url


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert [r.verdict for r in judge_urls(pages, rules, default="block").collect()] == ["block"]
    assert judge_urls(pages.limit(0), rules).count() == 0
