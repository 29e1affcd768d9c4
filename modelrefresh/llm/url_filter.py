"""Judge URLs against host and path rules with an exact cascade of Bloom filters."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelrefresh.llm.text import ascii_lower
from modelrefresh.sources.store import materialize

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ROUNDS = 8


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, where the path starts with ``path`` (ends in ``/``)."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return f"{self.host}{self.path}"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as 64-bit words, and the seed and number of its hashes."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        bits = 64 * len(self.words)
        # One literal, folded once by the optimiser, whatever the filter's size.
        table = F.from_json(F.lit(str(list(self.words))), "array<bigint>")
        found = F.lit(True)
        for place in bit_places(key, bits, self.hashes, self.seed):
            word = F.get(table, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def bit_places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * 64 + i), key), F.lit(bits)) for i in range(hashes)]


def build_level(keys: DataFrame, n_keys: int, false_rate: float, seed: int) -> Level:
    """A Bloom filter of the ``key`` column, its words combined on the executors."""
    hashes = max(1, round(-math.log2(false_rate)))
    n_words = max(1, math.ceil(n_keys * hashes / math.log(2) / 64))
    places = keys.select(F.explode(F.array(*bit_places(F.col("key"), 64 * n_words, hashes, seed))).alias("place"))
    rows = (places.groupBy(F.floor(F.col("place") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect())
    found = {r.word: r.bits for r in rows}
    return Level(tuple(found.get(i, 0) for i in range(n_words)), hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of ``universe`` are ``listed``.

    The first filter holds the listed keys, the next those keys of the
    universe that pass it by mistake, the next the listed keys that pass that
    one, and so on until no mistake is left. The first filter's error rate is
    set so that about as many keys pass by mistake as are listed; all filters
    together then take a few bytes per listed key and grow with the logarithm
    of the universe only.
    """
    listed = materialize(listed.select("key").distinct(), "listed-keys")
    n_listed = listed.count()
    if not n_listed:
        return []
    others = universe.select("key").join(listed, "key", "left_anti")
    n_others = others.agg(F.approx_count_distinct("key")).first()[0]
    levels = [build_level(listed, n_listed, min(0.5, n_listed / max(1, n_others)), seed=0)]
    inside, outside = listed, others
    while True:
        mistaken = materialize(outside.filter(levels[-1].holds(F.col("key"))).distinct(), "mistaken-keys")
        n = mistaken.count()
        if not n:
            return levels
        levels.append(build_level(mistaken, n, 0.5 if len(levels) < ROUNDS else 0.5 ** (len(levels) - ROUNDS + 2),
                                  seed=len(levels)))
        inside, outside = mistaken, inside


def is_listed(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is listed: it is if the first filter that lacks it holds mistakes."""
    listed = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        listed = F.when(~level.holds(key), F.lit(i % 2 == 1)).otherwise(listed)
    return listed


def rule_keys(host: Column, path: Column, labels: int, segments: int) -> Column:
    """Every rule that could fit a URL, as ``host suffix + path prefix``, longest first.

    Only suffixes of at most ``labels`` labels and prefixes of at most
    ``segments`` segments are made: no rule of the list has more.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    n_names, n_parts = F.size(names), F.size(parts)
    hosts = F.transform(F.sequence(F.least(n_names, F.lit(labels)), F.lit(1), F.lit(-1)),
                        lambda k: F.array_join(F.slice(names, n_names - k + 1, k), "."))
    paths = F.when(n_parts > 1, F.transform(
        F.sequence(F.least(n_parts - 1, F.lit(segments)), F.lit(1), F.lit(-1)),
        lambda k: F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/"))))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.coalesce(keys, F.array().cast("array<string>"))


def fitting_rules(keys: Column, cascade: list[Level], verdict: str) -> Column:
    """The listed ones among ``keys``, each with its length and the verdict."""
    return F.transform(F.filter(keys, lambda k: is_listed(cascade, k)), lambda k: F.struct(
        F.length(k).alias("length"), k.alias("rule"), F.lit(verdict).alias("verdict")))


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    One cascade per verdict is built over all rule keys that the pages' URLs
    could match, so the answer is exact and the pages are never joined or
    shuffled. A null URL, or one without ``://``, has an empty host and path
    and fits no rule; URLs without a fitting rule get ``otherwise``. Repeated
    rows are judged alike.

    Returns ``page_id, host, path, rule, verdict``.
    """
    if any(not r.path.startswith("/") or not r.path.endswith("/") for r in rules):
        raise ValueError("a rule's path starts and ends with a slash")
    if len({r.key for r in rules}) < len(rules):
        raise ValueError("two rules have the same host and path")
    spark = pages.sparkSession
    labels = max((r.host.count(".") + 1 for r in rules), default=1)
    segments = max((r.path.count("/") for r in rules), default=1)
    split = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    keyed = split.withColumn("keys", rule_keys(F.col("host"), F.col("path"), labels, segments))
    universe = materialize(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")

    matched = []
    for verdict in sorted({r.verdict for r in rules}):
        listed = spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict], "key string")
        cascade = build_cascade(listed, universe)
        matched.append(fitting_rules(F.col("keys"), cascade, verdict))
    if not matched:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    best = F.array_max(F.concat(*matched))
    return (keyed.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
