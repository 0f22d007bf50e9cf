"""Judging urls by rules and by a cascade of Bloom filters over listed hosts.

A Bloom filter of the listed hosts also passes some others. A second filter holds those, so
what it doesn't pass is certainly listed; it passes some listed hosts, which a third filter
holds, and so on until none is left over. Built over every host that occurs, the cascade
answers exactly for each of them, and the urls are never joined with the list.

Each level but the first halves what is left over, and the first is sized so that as many
other hosts as listed ones pass it. In all that takes about 1.5 * log2(hosts / listed hosts)
+ 5 bits for each listed host, whatever the number of urls.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formledger.llm.bits import bit_table
from formledger.llm.tables import stored
from formledger.llm.words import mix

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in host names of pages not worth keeping.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """The host, with A to Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """The path, from the host's end up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct of the longest rule that fits (``rule``, as host and path) and its ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def unwanted_host(host: Column, words: tuple[str, ...] = UNWANTED_WORDS) -> Column:
    """Whether a part of the host, between dots and hyphens, is one of ``words``."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))


@dataclass
class Level:
    """A Bloom filter: a bit table, and how many bits each key sets."""

    table: np.ndarray
    hashes: int

    def passes(self, keys: np.ndarray, level: int) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for k in range(self.hashes):
            at = _place(keys, level, k) & np.uint64(len(self.table) * 64 - 1)
            found &= (self.table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def _place(keys: np.ndarray, level: int, k: int) -> np.ndarray:
    return mix(keys.view(np.uint64) + np.uint64((level << 8 | k) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))


def _places(key: Column, level: int, hashes: int) -> Column:
    """The bits that a key sets in a level, as 64-bit hashes."""

    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy()
        return pd.Series(list(np.stack([_place(values, level, k).view(np.int64) for k in range(hashes)], axis=1)))

    return places(key)


def _passes(key: Column, level: Level, number: int) -> Column:
    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(level.passes(keys.to_numpy(), number))

    return passes(key)


def listed_in(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe that the cascade was built over is listed."""

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        values = keys.to_numpy()
        found, open_ = np.zeros(len(values), dtype=bool), np.arange(len(values))
        for i, level in enumerate(levels):
            open_ = open_[level.passes(values[open_], i)]
            # Even levels hold listed keys. A key that a later level stops stays as the one before left it.
            found[open_] = i % 2 == 0
        return pd.Series(found)

    return listed(key)


def build_cascade(universe: DataFrame) -> list[Level]:
    """Build the cascade over ``universe`` (key, listed): every 64-bit key that will be asked for.

    Only the filters come to the driver. Without listed keys there are no levels."""
    left = stored(universe.groupBy("key").agg(F.max("listed").alias("listed")), "cascade")
    sizes = {r["listed"]: r["count"] for r in left.groupBy("listed").count().collect()}
    levels: list[Level] = []
    while (held := sizes.get(len(levels) % 2 == 0, 0)) > 0:
        others = sizes.get(len(levels) % 2 == 1, 0)
        hashes = max(1, math.ceil(math.log2(max(2, others / held)))) if not levels else 1
        bits = 1 << math.ceil(math.log2(max(64, held * hashes / math.log(2))))
        side = left.where(F.col("listed") == (len(levels) % 2 == 0))
        table = bit_table(side.select(F.explode(_places(F.col("key"), len(levels), hashes)).alias("place")), F.col("place"), bits)
        levels.append(Level(table, hashes))
        # The keys held stay; of the others, those that pass are for the next level to hold.
        left = stored(left.where(_passes(F.col("key"), levels[-1], len(levels) - 1)), "cascade")
        sizes = {r["listed"]: r["count"] for r in left.groupBy("listed").count().collect()}
    return levels


def judge_urls(pages: DataFrame, rules: list[Rule], listed: Column) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url).

    The longest rule that fits decides; elsewhere a url is blocked if its host is listed.
    ``listed`` says so of a ``host`` column and is asked once for each different host. Null
    urls have no host and are allowed; repeated rows are each judged; other columns are ignored."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    key = F.xxhash64("host")
    levels = build_cascade(parts.select("host").distinct().select(key.alias("key"), F.coalesce(listed, F.lit(False)).alias("listed")))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(found["verdict"], F.when(listed_in(key, levels), "block").otherwise("allow"))
    return parts.select("page_id", "host", "path", found["rule"].alias("rule"), verdict.alias("verdict"))
