"""Hash sampling: a repeatable sample that does not depend on partitioning.

A line is kept when the first 8 hex digits of ``md5(seed ':' line)``, read as an unsigned 32-bit
integer, fall below ``ratio * 2^32``. Identical lines are therefore kept or dropped together, and
the same seed gives the same sample on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**32


def hash_limit(ratio: Column) -> Column:
    """The hex digits that the digests of a share ``ratio`` of all lines sort before."""
    limit = F.ceil(ratio * F.lit(HASH_SPACE))
    return F.when(limit >= HASH_SPACE, "g").otherwise(F.lpad(F.lower(F.hex(limit)), 8, "0"))


def hash_below(line: Column, seed: int, limit: Column) -> Column:
    """True if the line's digest sorts before ``limit``. Digests are compared as text, which takes half the
    time of reading them as numbers."""
    return F.md5(F.concat(F.lit(f"{seed}:"), line)) < limit


def hash_fraction_kept(line: Column, seed: int, ratio: Column) -> Column:
    return hash_below(line, seed, hash_limit(ratio))
