import re

from lakeloom.llm.jobs import URL_RULES
from lakeloom.llm.url_rules import DigestArray, UrlRule, judge_urls

URLS = [
    None, "", "no scheme", "http://", "https://WWW.Example.com/en/a?x=/fr/#y", "https://example.com/en/", "http://sub.example.com/en", "http://example.com",
    "http://notexample.com/en/", "http://a.net/es/1", "http://a.net/fr/1#x", "http://net/es/", "http://xnet/es/", "http://a.org/x", "ftp://b.com/?://c.net/es/",
    "http://a.net?/es/", "http://.com/", "http://ÄB.com/é", "http://a.net/es/1", "http://" + "a." * 300 + "net/es/" + "b" * 9000,
]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = []
    for rule in URL_RULES:
        own, _, start = rule.place.partition("/")
        if (host == own or host.endswith("." + own)) and path.startswith("/" + start):
            fits.append((len(rule.place), rule.place, rule.verdict))
    _, place, verdict = max(fits, default=(0, None, "allow"))
    return host, path, place, verdict


def test_the_longest_rule_wins(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, URL_RULES).collect()}
    assert found == {i: expected(u) for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_colliding_digests_are_told_apart():
    held = DigestArray.of(["a", "b", "d"], digest=lambda key: 7)
    assert held.holds(["a", "b", "c", "d", ""]).tolist() == [True, True, False, True, False]
    assert DigestArray.of([]).holds(["a"]).tolist() == [False]


def test_hosts_of_any_length(spark):
    hosts = ["a." * 100_000 + "example.com", "b" * 1_000_000 + ".net", "." * 100_000, "com"]
    pages = spark.createDataFrame([(i, f"http://{h}/en/x", "clash") for i, h in enumerate(hosts)], "page_id long, url string, host string")
    rules = [UrlRule("block", "example.com/en/"), UrlRule("allow", "com/"), UrlRule("block", "net/")]
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found == {0: (hosts[0], "example.com/en/", "block"), 1: (hosts[1], "net/", "block"), 2: (hosts[2], None, "allow"), 3: ("com", "com/", "allow")}
