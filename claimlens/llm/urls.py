"""URL filters: path rules by host, and a list of hosts kept in a Bloom filter cascade.

The first level of the cascade is a Bloom filter of the listed hosts.  Some hosts
of the corpus pass it by chance; the second level encodes those.  Some listed
hosts pass that one by chance, which the third level encodes, and so on until none
is left.  Since all hosts of the corpus are known, the first level that a host does
not pass tells exactly whether it is listed, and no join is needed to filter URLs.

The levels are built by grouping bit positions and are short binary literals in
the plan.  Their size is checked as they are built: a list too long for that is
joined instead, with the same results.

Defined cases: a null URL or one without "://" has an empty host and path; an empty
host is a host like any other; repeated URLs are judged one by one.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import materialize
from claimlens.sources.tables import read_table


class UrlRule(NamedTuple):
    """Holds for URLs of the host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: A host is listed if one of these words stands between its dots and hyphens.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
#: Bytes that a level may take in the plan.
LARGEST_LEVEL = 4 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case, and the path up to the query or fragment."""
    cut = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, cut, i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does."""
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)), F.struct(
        F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules]
    return F.array_max(F.array(*fits))


class Level(NamedTuple):
    """A Bloom filter: its bits, and the number of hash functions."""

    number: int
    octets: bytes
    hashes: int

    def holds(self, key: Column) -> Column:
        bits = F.lit(self.octets)

        def is_set(i: int) -> Column:
            at = _position(key, self.number, i, 8 * len(self.octets))
            octet = F.conv(F.hex(F.substring(bits, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
            return F.getbit(octet, (at % 8).cast("int")) == 1

        return reduce(Column.__and__, map(is_set, range(self.hashes)))


def _position(key: Column, level: int, i: int, bits: int) -> Column:
    # The key comes last, so that keys with the same hash on one level differ on others.
    return F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits))


def _encode(keys: DataFrame, number: int, count: int, passing: float) -> Level | None:
    """A filter of ``count`` keys that lets about the share ``passing`` of others through."""
    hashes = max(1, round(-math.log2(passing)))
    size = max(8, math.ceil(count * hashes / math.log(2) / 8))
    if size > LARGEST_LEVEL:
        return None
    positions = keys.select(F.explode(F.array(*[
        _position(F.col("key"), number, i, 8 * size) for i in range(hashes)])).alias("at"))
    octets = positions.groupBy(F.floor(F.col("at") / 8).alias("octet")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(at % 8 as int))")).alias("bits"))
    filled = bytearray(size)
    for octet, bits in octets.toLocalIterator():
        filled[octet] = bits
    return Level(number, bytes(filled), hashes)


def build_cascade(keys: DataFrame) -> list[Level] | None:
    """Levels for a table of all keys (key, listed), each once; None if one would be too large."""
    left = materialize(keys)
    counts = {r.listed: r["count"] for r in left.groupBy("listed").count().collect()}
    inside, levels = True, []
    while counts.get(inside):
        passing = min(0.5, counts[inside] / (math.sqrt(2) * counts.get(not inside, 0))) if not levels and counts.get(
            not inside) else 0.5
        level = _encode(left.where(F.col("listed") == inside), len(levels), counts[inside], passing)
        if level is None:
            return None
        levels.append(level)
        # Those inside stay; of the others, only those that pass matter from here on.
        left = materialize(left.where((F.col("listed") == inside) | level.holds(F.col("key"))))
        inside = not inside
        counts = {r.listed: r["count"] for r in left.groupBy("listed").count().collect()}
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Exact for the keys that the cascade was built from."""
    listed = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        listed = F.when(level.holds(key), listed).otherwise(F.lit(level.number % 2 == 1))
    return listed


def filter_urls(urls: DataFrame, listed_hosts: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to rows with a column ``url``.

    ``listed_hosts`` has a column ``host``.  Without a fitting rule, a URL is
    blocked if its host is listed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = urls.withColumns({"host": host, "path": path})
    known = parsed.select("host", F.lit(False).alias("listed")).union(
        listed_hosts.where("host is not null").select("host", F.lit(True)))
    levels = build_cascade(known.groupBy(F.col("host").alias("key")).agg(F.max("listed").alias("listed")))
    if levels is None:
        names = listed_hosts.select(F.col("host").alias("_listed")).distinct()
        parsed = parsed.join(names, parsed["host"] == F.col("_listed"), "left")
        listed = F.col("_listed").isNotNull()
    else:
        listed = is_listed(F.col("host"), levels)
    fitting = longest_rule(F.col("host"), F.col("path"), rules)
    return parsed.withColumn("_rule", fitting).withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce(F.col("_rule.verdict"), F.when(listed, F.lit("block")).otherwise(F.lit("allow"))),
    }).select(*[c for c in urls.columns if c not in ("host", "path", "rule", "verdict")], "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page: page_id, host, path, rule, verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    host, _ = host_and_path(F.col("url"))
    listed = pages.select(host.alias("host")).where(
        F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, LISTED_WORDS)))).distinct()
    return filter_urls(pages, listed).drop("url")
