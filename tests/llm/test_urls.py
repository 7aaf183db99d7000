"""URL rules against trying every rule on every url."""

from __future__ import annotations

import random

from starcube.llm.urls import RULES, judge_pages


def plain(url: str | None, rules) -> tuple:
    head, found, rest = (url or "").partition("://")
    rest = rest if found else ""
    end = min((i for i in (rest.find(c) for c in "/?#") if i >= 0), default=len(rest))
    host, path = rest[:end], rest[end:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[:min((i for i in (path.find(c) for c in "?#") if i >= 0), default=len(path))]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_like_trying_every_rule(spark):
    rng = random.Random(2)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "a.com", "a-b.org"]
    rules = {(rng.choice(hosts), rng.choice(["/", "", "/e", "/en/", "/en/1", "/en/12"])): rng.choice(["allow", "block"])
             for _ in range(25)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{rng.choice(['', 'www.', 'B.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/en/123', '/e?x=1', '#t', '?a=/en/1'])}"
            for _ in range(400)]
    urls += [None, "", "no address", "http://", "http:///en/1", "x://A.ORG\n/en/1", "mailto:a@a.org", "http://a.org./en/", "http://é.org/é"]
    rows = list(enumerate(urls)) + [(0, urls[0])]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string").repartition(3),
                      spark.createDataFrame(rules, RULES)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *plain(u, rules)) for i, u in rows), key=repr)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert [tuple(r) for r in judge_pages(pages, spark.createDataFrame([], RULES)).collect()] == [(1, "a.org", "/x", None, "allow")]
    assert judge_pages(pages.limit(0), spark.createDataFrame([("org", "/", "block")], RULES)).count() == 0
