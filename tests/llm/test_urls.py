"""Addresses are judged by the longest rule that fits, else by exact membership in a list."""

import pytest

from dcpulse.llm import urls


def test_hosts_paths_and_verdicts(spark):
    cases = [
        ("https://News.Example.ORG/es/1?q#x", "news.example.org", "/es/1", "example.org/es/", "block"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("a://b://c.com/de/", "b:", "//c.com/de/", None, "allow"),
        ("x://shop.com#/de/", "shop.com", "", None, "allow"),
        ("http://casino.example.net/a", "casino.example.net", "/a", None, "block"),
        ("http://casino.example.org/a", "casino.example.org", "/a", "org/", "allow"),
        ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = urls.with_host_and_path(spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string"))
    found = urls.judge(pages, urls.hosts_named(pages)).orderBy("page_id").select("url", "host", "path", "rule", "verdict")
    assert list(map(tuple, found.collect())) == cases


@pytest.mark.parametrize("keys_per_cascade", [500_000, 700])
def test_membership_is_exact(spark, monkeypatch, keys_per_cascade):
    monkeypatch.setattr(urls, "KEYS_PER_CASCADE", keys_per_cascade)
    rows = spark.range(20_000).selectExpr("id", "concat('host', id % 15000) as host", "'own' as listed_before")
    listed = rows.where("id % 7 = 0 and id < 15000").select("host").union(spark.createDataFrame([("elsewhere",), (None,)], "host string"))
    found = urls.with_membership(rows, listed)
    assert found.count() == 20_000 and found.where("listed <> (id % 15000 % 7 = 0)").count() == 0


def test_empty_list_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, host string")
    assert urls.with_membership(rows, rows.limit(0)).where("listed").count() == 0
    assert urls.with_membership(rows.limit(0), rows).count() == 0
