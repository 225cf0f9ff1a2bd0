"""Page verdicts against a plain reading of the rules, and cascades against sets."""

import random

import numpy as np

import cairn.llm.url_filter as url_filter
from cairn.llm.bloom_cascade import build_cascade, key_hashes

RULES = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "b.a.com", "/en/"), ("block", "net", "/es/"), ("allow", "net", "/es/x")]


def expected(url, rules, unwanted):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    covers = lambda h, p: (host == h or host.endswith("." + h)) and path.startswith(p)
    fitting = [(len(h + p), h + p, v) for v, h, p in rules if covers(h, p)]
    if fitting:
        return host, path, max(fitting)[1], max(fitting)[2]
    return host, path, None, "block" if any(covers(h, "") for h in unwanted) else "allow"


def judge(spark, urls, rules, unwanted):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    listed = spark.createDataFrame([(h, "") for h in unwanted], "host string, path string")
    rows = url_filter.judge_pages(pages, rules, listed).orderBy("page_id").collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in rows]


def test_rules_and_lists(spark):
    dice = random.Random(2)
    hosts = ["a.com", "b.a.com", "WWW.B.a.com", "xa.com", "net", "q.net", "a..com", "spam.org", "x.spam.org", "nospam.org", "com", ""]
    paths = ["", "/", "/en/", "/en", "/en/1", "/es/x/y", "/es/", "?a=/en/", "#/en/", "/es/?u=http://a.com/en/", "/é/en/"]
    urls = [f"{dice.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "a.com/en/", "://", "http://" + "a." * 20_000 + "com/" + "x" * 50_000, "http:\n//a.com", "x\n://a.com/en/"] + urls[:5]
    assert judge(spark, urls, RULES, ["spam.org"]) == [expected(u, RULES, ["spam.org"]) for u in urls]
    assert judge(spark, urls, [], []) == [expected(u, [], []) for u in urls]
    assert judge(spark, [], RULES, ["spam.org"]) == []


def test_long_lists_are_judged_in_parts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "CASCADE_KEYS", 40)
    rules = [("block", f"h{i}.org", f"/{'x' * (i % 3)}") for i in range(0, 300, 3)] + [("block", "org", "/")]
    urls = [f"http://h{i}.org/xx" for i in range(300)]
    assert judge(spark, urls, rules, []) == [expected(u, rules, []) for u in urls]


def test_unwanted_hosts(spark):
    names = ["m.casino-win.example.com", "casino.org", "casinos.org", "x.ads", "loads.net", "a.b", "", None]
    hosts = spark.createDataFrame([(n,) for n in names], "host string")
    assert {r.host for r in url_filter.unwanted_hosts(hosts).collect()} == {"casino-win.example.com", "casino.org", "ads"}


def test_cascade_is_exact_for_all_keys(spark):
    listed = "id % 7 = 0"
    keys = spark.range(60_000).select(*key_hashes("id"), "id")
    cascade = build_cascade(keys.where(listed), keys.union(keys))
    rows = keys.toPandas()
    assert len(cascade.levels) > 2
    assert (cascade.has(rows.h1.to_numpy(), rows.h2.to_numpy()) == (rows.id % 7 == 0).to_numpy()).all()
    assert not build_cascade(keys.where("false"), keys).has(np.arange(3), np.arange(3)).any()
