"""Reproducible per-row random integers.

``F.rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster gives different values.  Hashing the seed with a row key
gives the same value for the same row wherever it is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_int(seed: int, key: Column, low: int, high: int) -> Column:
    """A uniform integer in ``[low, high)`` from the first 32 bits of ``md5(seed:key)``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(bits, F.lit(high - low))).cast("int")
