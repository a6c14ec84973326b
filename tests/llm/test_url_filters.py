"""Rules and template verdicts for urls. Hosts and urls are made up for the tests."""

from tradeloom.llm.url_filters import SECTION_RULES, Rule, judge_urls


def judged(spark, urls, rules, **settings):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id LONG, url STRING, host STRING")
    return {r.page_id: r for r in judge_urls(pages, rules, **settings).collect()}


def test_longest_rule_decides(spark):
    urls = {
        "https://Shop.Example.COM/en/1?q#f": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://net/es/://a": ("net", "/es/://a", "net/es/", "block"), "http://a.net/ES/": ("a.net", "/ES/", None, None),
        "http://com?/x": ("com", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None)}
    got = judged(spark, list(urls), SECTION_RULES)
    for row, (host, path, rule, verdict) in zip((got[i] for i in range(len(urls))), urls.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") and (verdict is None or row.verdict == verdict)


def test_templates_carry_verdicts_to_urls_without_a_rule(spark):
    # Rules label half of the titles in each section.
    titles = [(s, i) for s in ("offers", "news") for i in range(40)]
    urls = [f"http://shop.example/{s}/title-{s}-{i}/" for s, i in titles]
    rules = [Rule("block" if s == "offers" else "allow", "shop.example", f"/{s}/title-{s}-{i}/") for s, i in titles if i % 2]
    got = judged(spark, urls, rules)
    for n, (s, i) in enumerate(titles):
        assert got[n].verdict == ("block" if s == "offers" else "allow")
        assert got[n].template == (None if i % 2 else f"/{s}/*")


def test_alike_branches_are_merged_for_more_evidence(spark):
    # Six sections with four blocked labels each: one alone is too little evidence, together they are enough.
    urls = [f"http://a.example/s{s}/{s}-{i}" for s in range(6) for i in range(8)] + [f"http://a.example/ok/{i}" for i in range(30)]
    rules = [Rule("block", "a.example", f"/s{s}/{s}-{i}") for s in range(6) for i in range(4)] + [Rule("allow", "a.example", "/ok/1")]
    got = judged(spark, urls, rules, purity=0.9)
    assert {got[n].verdict for n in range(48)} == {"block"}
    assert {got[n].template for n in range(48) if got[n].rule is None} == {"/s0|s1|s2|s3|s4|s5/*"}
    alone = judged(spark, [u for u in urls if "/s0/" in u or "/ok/" in u], [r for r in rules if "/s0/" in r.path or "/ok/" in r.path], purity=0.9)
    assert {r.verdict for r in alone.values() if r.rule is None} == {"allow"}


def test_nothing_labelled_and_no_rows(spark):
    assert {r.verdict for r in judged(spark, ["http://a/b", None], []).values()} == {"allow"}
    pages = spark.createDataFrame([], "page_id LONG, url STRING")
    assert judge_urls(pages, SECTION_RULES).collect() == []
