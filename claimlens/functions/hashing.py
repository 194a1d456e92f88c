"""Seeded, partition-independent random order of rows.

A row's place in the order is ``md5(seed || ':' || key)``, ties broken by the
key.  It depends only on the seed and the key, never on partitioning, task
order or cluster size, so samples, splits and folds are reproducible and the
same text computes them in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 13 hex digits = 52 bits, exactly representable in a double.
_PREFIX_DIGITS = 13
_PREFIX_SCALE = float(16 ** _PREFIX_DIGITS)


def seeded_digest(key: str | Column, seed: int) -> Column:
    """Hex md5 of ``'<seed>:<key>'``; sorting by it shuffles the keys."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def uniform_from_digest(digest: Column) -> Column:
    """A double in [0, 1) that orders rows like the digest's leading bits."""
    return (F.conv(F.substring(digest, 1, _PREFIX_DIGITS), 16, 10).cast("double")
            / F.lit(_PREFIX_SCALE))
