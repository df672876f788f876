"""Reproducible pseudo-random draws from a seed and a key, without a random generator.

u = (first 8 hex digits of the lower-case MD5 of "seed:key...") / 2^32, in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(seed: int | str, *parts: Column) -> Column:
    """Lower-case hex MD5 of the string ``seed:part1:part2...``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]))


def uniform(seed: int | str, *parts: Column) -> Column:
    """A value in [0, 1) fixed by the seed and the key parts."""
    head = F.substring(hash_key(seed, *parts), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
