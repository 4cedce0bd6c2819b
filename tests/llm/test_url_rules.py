import random
import re

from codetrawl.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", "", "block")]
URLS = [None, "", "no scheme.org/", "http://", "http://Example.ORG/es/x?q#f", "https://w.example.org/en/12",
        "https://notexample.org/es/", "http://org", "http://org/", "ftp://x.com/de/\n/z", "http://com/fr/", "http://.org/",
        "http://example.org./es/", "a://b://c.com/fr/", "http://É.org/É", "http://b.A.com?x/fr/", "http://x.com/de/" + "y" * 100_000]


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(1)
    urls = URLS + [f"http://{'.'.join(rng.choices(['a', 'example', 'b', 'org', 'com'], k=rng.randint(1, 4)))}"
                   f"{rng.choice(['', '/es/1', '/en/1', '/en/2', '/fr/', '/de/a'])}" for _ in range(200)]
    urls += urls[:20]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES + [RULES[0], (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: judged(u, RULES) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_runs_in_the_jvm_only(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    plan = judge_urls(pages, rules)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
