"""URL rules and listed URLs against a plain check of every rule."""

import re

from quayside.llm.url_filter import judge_urls, possible_hits

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.org", "", "block"), ("a.org", "/one/two", "allow"), ("twice.com", "/", "allow"), ("twice.com", "/", "block"),
         (None, "/", "block"), ("example.com", None, "block"), ("example.com", "no-slash/", "block")]
BLOCKED = ["http://spam.example.com/buy?x=1", "https://X.EXAMPLE.net/en/listed", None, "", "no scheme", "ftp://bare.com"]
URLS = ["https://www.example.net/en/1?a=/de/", "http://example.net/de/", "http://EXAMPLE.NET", "http://example.net/en", "http://notexample.com/de/1",
        "http://a.example.com/de/x/y/z.html#top", "http://example.com/DE/", "https://b.org/fr/", "https://b.org/fr", "http://a.org", "http://x.a.org/one/two",
        "http://a.org/one/two/three", "https://spam.example.com/buy#now", "http://spam.example.com/buy/", "http://x.example.net/en/listed", "http://twice.com/",
        "bare.com", "http://bare.com?q", "http://", "://x.org/fr/a", "a://b://c.net/", None, "", "http://É.net/é", "http://net/" + "a/" * 5000,
        "http://" + "a." * 3000 + "net/x", "http://b.org/fr/", "http://b.org/fr/"]


def judged(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if h is not None and p is not None and p[:1] in ("", "/")
            and (host == h or host.endswith("." + h)) and (path == p or (p[-1:] in ("", "/") and path.startswith(p)))]
    if fits:
        _, _, verdict, rule = max(fits)
        return host, path, rule, verdict
    listed = {(m[1].lower(), m[2]) for m in (re.search(r"://([^/?#]*)([^?#]*)", b or "") for b in BLOCKED) if m}
    return host, path, None, "block" if (host, path) in listed else "allow"


def test_equal_to_a_check_of_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame([(u,) for u in BLOCKED], "url string")
    got = judge_urls(pages.union(pages.where("page_id = 3")), rules, blocked).collect()
    assert len(got) == len(URLS) + 1
    assert {r.page_id: tuple(r)[1:] for r in got} == dict(enumerate(map(judged, URLS)))
    assert judge_urls(pages.where("false"), rules, blocked).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false"), blocked.where("false")).collect()} == {"allow"}


def test_the_bloom_filter_keeps_every_key_and_few_others(spark):
    keys = spark.range(5000).selectExpr("concat('k', id) as key")
    kept = possible_hits(spark.range(50_000).selectExpr("concat('k', id) as key"), keys)
    assert kept.join(keys, "key", "left_semi").count() == 5000
    assert kept.count() < 5000 + 45_000 * 0.02
