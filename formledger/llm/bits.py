"""A bit table of fixed size that tells which keys certainly aren't in a set.

It is what tasks get instead of the set itself: its size doesn't depend on the data. A
fuller table lets more other keys pass, which later steps then drop exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 MB.
TABLE_BITS = 1 << 24


def bit_table(df: DataFrame, key: Column, bits: int = TABLE_BITS) -> np.ndarray:
    """The table of the 64-bit hashes ``key``, as words of 64 bits; ``bits`` is a power of two."""
    at = df.select(F.pmod(key, F.lit(bits)).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("held"))
    table = np.zeros(max(1, bits >> 6), dtype=np.uint64)
    for r in words.collect():
        table[r["word"]] = r["held"] & 0xFFFFFFFFFFFFFFFF
    return table


def may_have(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, False if it certainly isn't in the table."""
    at = keys.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
