"""URL filtering with a cascade of Bloom filters that is exact for a corpus.

A Bloom filter never misses a listed key but accepts some others.  When all
keys that will ever be asked for are known, the errors can be listed too: the
second level encodes the unlisted keys that the first accepts, the third the
listed keys that the second accepts, and so on until no errors are left.  The
first level that rejects a key tells whether it is listed.  The filters take a
few bits for each listed key and go to every worker, so urls are judged where
they are read, without a join.

A key is a host or parent domain, followed by a prefix of the path: the key
``example.net/en/`` covers that host and its subdomains below ``/en/``, and
``example.net`` covers all their pages.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import stored, table
from latepanes.session import ship_package

#: (verdict, host, path); the longest rule that fits a url decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Words in host names of link farms, gambling, pills and trackers.
UNWANTED_HOST_WORDS = ("ads", "bets", "casino", "pills", "spam", "track")

#: All levels together go to every worker.
MAX_FILTER_BYTES = 256 << 20
HASHES = 4
#: With four hashes, one in 40 keys that a level should reject passes.
BITS_PER_KEY = 8


def host_of(url: str) -> Column:
    """Between the first '://' and the next '/', '?' or '#', with A-Z in lower
    case; empty without '://' and for null."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """From the end of the host to the next '?' or '#'."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def candidate_keys(host: str, path: str, labels: int, path_sizes: Sequence[int]) -> Column:
    """The keys that could cover a url, longest first.

    Only parent domains of at most ``labels`` labels and path prefixes of the
    given sizes are tried, as no listed key has others.
    """
    parts = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), ".")
    )
    prefixes = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_sizes])
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    by_length = F.array_sort(F.transform(F.array_compact(keys), lambda k: F.struct((-F.length(k)).alias("size"), k.alias("key"))))
    return F.when(F.col(host) == "", F.array().cast("array<string>")).otherwise(F.coalesce(by_length["key"], F.array().cast("array<string>")))


def hashed(key: Column) -> list[Column]:
    """Two hashes that stand for a key; equal ones for two keys are not to be expected."""
    return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")]


def positions(a: np.ndarray, b: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A row of bit positions for each key, different on each level."""
    a, b = a.view(np.uint64), b.view(np.uint64)
    start = (a ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    steps = np.arange(HASHES, dtype=np.uint64)[:, None] * (b | np.uint64(1))
    mixed = start + steps
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(bits)).T


def passes_level(a: np.ndarray, b: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    at = positions(a, b, level, 8 * len(bits))
    return ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def is_listed(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Whether each key is listed: it is if the first level to reject it is an
    even one, counted from 1, or if none does and their number is odd."""
    listed = np.full(len(a), len(levels) % 2 == 1)
    asked = np.arange(len(a))
    for level, bits in enumerate(levels):
        passing = passes_level(a[asked], b[asked], level, bits)
        listed[asked[~passing]] = level % 2 == 1
        asked = asked[passing]
    return listed


def filter_of(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """One level over ``keys`` (a, b).  Tasks set bits, Spark merges them by
    word, and only the words of the filter come back."""

    @F.arrow_udf("array<long>")
    def places(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(positions(np.asarray(a), np.asarray(b), level, 8 * size).astype(np.int64).tolist(), pa.list_(pa.int64()))

    place = F.explode(places("a", "b"))
    words = (
        keys.select(place.alias("at"))
        .groupBy(F.shiftright("at", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, CAST(at % 8 AS INT))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(size, np.uint8)
    bits[words["byte"].to_numpy()] = words["bits"].to_numpy()
    return bits


def accepted_by(level: int, bits: np.ndarray) -> Column:
    @F.arrow_udf("boolean")
    def accepted(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(passes_level(np.asarray(a), np.asarray(b), level, bits))

    return accepted("a", "b")


def build_cascade(listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> list[np.ndarray]:
    """Levels that tell the keys of ``listed`` from all others of ``universe``.

    Both have a column ``key``.  Listed keys that the universe lacks need no
    room.  Raises ValueError if the filters would exceed ``max_bytes``; a list
    of that size is to be split by host and applied in parts.
    """
    ship_package(universe.sparkSession)
    marked = universe.select(*hashed(F.col("key")), F.lit(0).alias("listed"), F.lit(1).alias("asked")).union(
        listed.select(*hashed(F.col("key")), F.lit(1), F.lit(0))
    )
    keys = stored(marked.groupBy("a", "b").agg(F.max("listed").alias("listed"), F.max("asked").alias("asked")).where("asked = 1"))
    inside, outside = keys.where("listed = 1").select("a", "b"), keys.where("listed = 0").select("a", "b")
    levels: list[np.ndarray] = []
    while count := inside.count():
        size = max(8, count * BITS_PER_KEY // 8)
        if size + sum(map(len, levels)) > max_bytes:
            raise ValueError(f"a list of {count} keys in use exceeds the {max_bytes} bytes that workers can hold")
        level, bits = len(levels), filter_of(inside, len(levels), size)
        levels.append(bits)
        inside, outside = stored(outside.where(accepted_by(level, bits))), inside
    return levels


def add_first_listed(urls: DataFrame, keys: Column, levels: list[np.ndarray], name: str) -> DataFrame:
    """Add the first listed one of each url's ``keys``, or null."""
    shared = urls.sparkSession.sparkContext.broadcast(levels)

    @F.arrow_udf("int")
    def first(a: pa.Array, b: pa.Array) -> pa.Array:
        hits = is_listed(a.flatten().to_numpy(), b.flatten().to_numpy(), shared.value)
        ends = np.cumsum([0, *map(len, a)])
        at = np.append(np.flatnonzero(hits), len(hits))
        following = at[np.searchsorted(at, ends[:-1])]
        result = np.where(following < ends[1:], following - ends[:-1], -1)
        return pa.array(result, pa.int32(), mask=result < 0)

    hashes = {"_a": F.transform("_keys", lambda k: hashed(k)[0]), "_b": F.transform("_keys", lambda k: hashed(k)[1])}
    found = urls.withColumn("_keys", keys).withColumns(hashes).withColumn("_first", first("_a", "_b"))
    return found.withColumn(name, F.get("_keys", "_first")).drop("_keys", "_a", "_b", "_first")


def judge_urls(pages: DataFrame, blocked_hosts: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages``.

    The longest rule that fits decides.  A url that no rule fits is blocked if
    its host or a parent domain is in ``blocked_hosts`` (host), else allowed;
    its rule is null.  A url without '://' has no host and is allowed.
    """
    spark = pages.sparkSession
    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    urls = judged.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "page_id")
    longest = blocked_hosts.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = max([longest, *(host.count(".") + 1 for _, host, _ in rules)])
    lists = {
        "rules": (spark.createDataFrame([(host + path,) for _, host, path in rules], "key string"), {len(path) for *_, path in rules}),
        "hosts": (blocked_hosts.select(F.col("host").alias("key")), {0}),
    }
    for name, (listed, sizes) in lists.items():
        keys = candidate_keys("host", "path", labels, sorted(sizes))
        levels = build_cascade(listed, urls.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct())
        urls = add_first_listed(urls, keys, levels, f"{name}_key")
    verdicts = F.create_map(*[F.lit(x) for verdict, host, path in rules for x in (host + path, verdict)])
    by_list = F.when(F.col("hosts_key").isNotNull(), "block").otherwise("allow")
    return urls.select(
        "page_id", "host", "path", F.col("rules_key").alias("rule"), F.coalesce(verdicts[F.col("rules_key")], by_list).alias("verdict")
    )


def unwanted_hosts(pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """The hosts of ``pages`` with an unwanted word between dots and hyphens."""
    pattern = rf"(^|[.-])({'|'.join(map(re.escape, words))})([.-]|$)"
    return pages.select(host_of("url").alias("host")).where(F.col("host").rlike(pattern)).distinct()


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, unwanted_hosts(pages))
