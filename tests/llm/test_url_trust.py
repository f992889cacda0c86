"""URL rules, and verdicts that follow links between made-up hosts."""

from __future__ import annotations

from churnlens.llm import url_trust

PAGES = "page_id long, url string, html string, score string, host string"


def judged(spark, rows, rules=url_trust.RULES):
    pages = spark.createDataFrame([(i, u, h, "x", "x") for i, (u, h) in enumerate(rows)], PAGES)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judged(pages, rules).collect()}


def test_rules(spark):
    urls = [
        "https://WWW.Example.com/en/a?x=/fr/", "http://example.com/en/#a", "http://a.b.example.com/en/x", "http://shop.com/",
        "http://shop.com", "x://a.net/es/1", "x://a.net/de/1", "x://net/fr/", "http://planet/es/1", "no scheme/en/", None, "",
        "://com/a://b.net/es/",
    ]
    got = judged(spark, [(u, None) for u in urls])
    assert [got[i][2:] for i in range(len(urls))] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("example.com/en/", "block"), ("com/", "allow"),
        (None, "allow"), ("net/es/", "block"), (None, "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("com/", "allow"),
    ]
    assert got[0][:2] == ("www.example.com", "/en/a")
    assert got[9][:2] == got[10][:2] == ("", "")
    assert got[12][:2] == ("com", "/a://b.net/es/")


def test_verdicts_follow_links(spark):
    link = '<a class="x" href="{}">x</a><a href="/home">y</a>'
    rows = [
        ("http://bad.net/1", None),
        ("http://good.com/1", link.format("https://Friend.org/a")),
        ("http://farm.org/1", link.format("http://bad.net/1")),  # links to a blocked host
        ("http://friend.org/1", link.format("//bad.net/x")),  # so does this one, but a trusted host links to it
        ("http://second.org/1", link.format("http://farm.org/")),
        ("http://quiet.org/1", "<p>no links</p>"),
    ]
    got = judged(spark, rows, (("allow", "com/"), ("block", "net/")))
    assert [got[i][3] for i in range(6)] == ["block", "allow", "block", "allow", "block", "allow"]


def test_partly_blocked_hosts(spark):
    link = '<a href="http://{}/">x</a>'
    rows = [
        ("http://mixed.net/es/1", None),
        ("http://mixed.net/de/1", link.format("farm.org")),  # clean; the distrust of farm.org is only its own
        ("http://farm.org/1", link.format("mixed.net")),
        ("http://part.net/es/1", None),
        ("http://part.net/de/1", link.format("worst.net")),  # distrusted for its link
        ("http://worst.net/es/1", None),
    ]
    got = judged(spark, rows)
    assert [got[i][3] for i in range(6)] == ["block", "allow", "block", "block", "block", "block"]


def test_empty_table(spark):
    assert judged(spark, []) == {}
