"""URL parts, rules and the Bloom filter cascade."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from claimlens.llm import urls

URLS = [
    "http://Shop.Example.com/en/1?q=/x", "https://www.example.com/en/2#a", "http://a.www.example.com/en/", "http://example.com",
    "http://example.com/fr/", "https://x.net/es/9", "https://x.net/de/9", "https://notexample.com/en/", "ftp://spam.test/a",
    "mailto:someone", "", None, "http://a://b/c", "http://\u00c4.net/fr/x", "//x.net/es/", "http://x.net/es/9",
]


def plain(url, listed):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in urls.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
    verdict = rule.verdict if rule else "block" if host in listed else "allow"
    return host, path, rule and rule.host + rule.path, verdict


@pytest.mark.parametrize("largest", [urls.LARGEST_LEVEL, 0])
def test_verdicts(spark, monkeypatch, largest):
    monkeypatch.setattr(urls, "LARGEST_LEVEL", largest)
    table = spark.createDataFrame([(i, u, "k") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("spam.test",), ("x.net",), ("x.net",), ("unseen.test",), (None,)], "host string")
    got = urls.filter_urls(table, listed).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [plain(u, {"spam.test", "x.net"}) for u in URLS]
    assert urls.filter_urls(table.limit(0), listed).count() == 0


@pytest.mark.parametrize("every", [2, 50, 10_000])
def test_cascade_is_exact_for_all_keys(spark, every):
    keys = spark.range(6000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % every == 1).alias("listed"))
    levels = urls.build_cascade(keys)
    assert (len(levels) > 1) == (every < 10_000)
    assert keys.where(urls.is_listed(F.col("key"), levels) != F.col("listed")).count() == 0


def test_cascade_of_nothing(spark):
    keys = spark.createDataFrame([("a", False)], "key string, listed boolean")
    assert urls.build_cascade(keys) == []
    assert keys.where(urls.is_listed(F.col("key"), [])).count() == 0
