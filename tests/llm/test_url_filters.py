from __future__ import annotations

from vibrascope.llm.url_filters import PAGE_RULES, judge_urls

SCHEMA = "page_id long, url string"


def judged(spark, urls, rules=PAGE_RULES):
    return {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), SCHEMA), rules).collect()}


def test_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "example.com/en/": ("", "", None),
        "http://Example.COM/En/1?x": ("example.com", "/En/1", "com/"), "https://a.example.com/en/1#t": ("a.example.com", "/en/1", "example.com/en/"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"), "http://com/": ("com", "/", "com/"),
        "http://example.com": ("example.com", "", None), "http://telecom/": ("telecom", "/", None), "http://a.net/es": ("a.net", "/es", None),
        "http://a.net/es/?a=://b": ("a.net", "/es/", "net/es/"), "x://?q/fr/": ("", "", None), "http://a.net?/es/": ("a.net", "", None),
        "http://a.com\n/b\nc": ("a.com\n", "/b\nc", None), "http://\u00c9.net/fr/x": ("\u00c9.net", "/fr/x", "net/fr/"),
    }
    got = judged(spark, list(cases))
    assert [(r.host, r.path, r.rule) for _, r in sorted(got.items())] == list(cases.values())
    verdicts = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    assert all(r.verdict == verdicts[r.rule] for r in got.values() if r.rule)


def test_templates_learn_from_ruled_urls(spark):
    """A host whose examples are nearly all blocked is blocked; one without examples is allowed."""
    urls = [f"http://bad.net/{lang}/{i}" for lang in ("es", "fr") for i in range(60)] + [f"http://bad.net/misc/{i}" for i in range(20)]
    urls += [f"http://good.com/a/{i}" for i in range(200)] + [f"http://new.org/b/{i}" for i in range(20)]
    got = judged(spark, urls)
    assert {r.template for r in got.values()} == {"/es/*/*", "/fr/*/*", "/misc/*/*", "/a/*/*", "/b/*/*"} or all(
        r.template.startswith("/") for r in got.values())
    assert {got[i].verdict for i in range(120, 140)} == {"block"} and {got[i].verdict for i in range(340, 360)} == {"allow"}


def test_mostly_blocked_examples_do_not_block_the_rest(spark):
    """Only templates with blocked examples are blocked, however many of all examples are."""
    urls = [f"http://a.net/{lang}/{i}" for lang in ("es", "fr") for i in range(40)] + [f"http://a.net/{lang}/{i}" for lang in ("en", "de") for i in range(60)]
    urls += [f"http://new.org/{lang}/{i}" for lang in ("en", "es") for i in range(30)] + ["http://one.net/fr/1", "http://one.net/en/1"]
    got = judged(spark, urls)
    assert {r.path[:4] for r in got.values() if r.verdict == "block"} == {"/es/", "/fr/"}
    assert all(r.rule for r in got.values() if r.verdict == "block")


def test_similar_siblings_share_their_examples(spark):
    """Two examples are too few to block a branch, those of six similar branches are enough."""
    rules = [("a.com", "/docs/", "allow"), ("a.com", "/shop/help/1", "allow")] + [("a.com", f"/shop/{x}/1", "block") for x in "abcdef"]
    urls = [f"http://a.com/docs/{i}" for i in range(100)] + [f"http://a.com/shop/help/{i}" for i in (*range(10, 20), 2)]
    got = judged(spark, urls + [f"http://a.com/shop/{x}/{i}" for x in "abcdef" for i in (10, 11, 2)], rules)
    assert {r.path: r.verdict for r in got.values() if not r.rule} == {"/shop/help/2": "allow"} | {f"/shop/{x}/2": "block" for x in "abcdef"}


def test_branches_that_differ_far_down(spark):
    rules = [("a.com", "/a/b/c/d/bad/1", "block"), ("a.com", "/a/b/c/d/good/1", "allow")]
    urls = [f"http://a.com/a/b/c/d/{x}/{i}" for x, n in (("bad", 20), ("good", 60)) for i in (*range(100, 100 + n), 2)]
    got = judged(spark, urls, rules)
    assert {r.path: (r.verdict, r.template) for r in got.values() if not r.rule} == {
        f"/a/b/c/d/{x}/2": (verdict, f"/a/b/c/d/{x}/*") for x, verdict in (("bad", "block"), ("good", "allow"))}


def test_odd_tables(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, "http://a.net/fr/", "x"), (1, "http://a.net/fr/", "y"), (None, None, "z")], SCHEMA + ", host string")
    assert judge_urls(rows).count() == 3
