"""Exact, reproducible train/test split.

Rows are ordered by ``(md5('<seed>:<key>'), key)``; the ``ceil(test_size * n)``
smallest pairs are the test rows.  Rather than a global window (one task for
the whole table), the cut is found by counting rows per hash range: each pass
is a small grouped count by the next few hex digits of the hash, narrowing to
the digits that the cut begins with, until so few rows begin with them that they can be collected.
The split is then a per-row comparison with the cut, independent of
partitioning and row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of the hash that each pass counts rows by.
DIGITS = 3
COLLECT_LIMIT = 200_000
HASH_DIGITS = 32


def split_hash(key: str, seed: int) -> Column:
    """Hex md5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def held_out_rows(n: int, test_size: float) -> int:
    """``ceil(test_size * n)`` computed exactly (0.2 * 15 is 3, not 4)."""
    return math.ceil(Fraction(str(test_size)) * n)


def split_cut(df: DataFrame, key: str, k: int, seed: int = 42):
    """The ``k``-th smallest ``(hash, key)`` pair (1-based), or None when ``k == 0``."""
    if k <= 0:
        return None
    keyed = df.select(F.col(key).alias("_key"), split_hash(key, seed).alias("_h"))
    start, below, rank = "", 0, k - 1
    while True:
        inside = keyed.where(F.col("_h").startswith(start))
        digits = F.substring("_h", len(start) + 1, DIGITS).alias("b")
        for b, n in sorted(tuple(r) for r in inside.groupBy(digits).agg(F.count(F.lit(1)).alias("n")).collect()):
            if rank < below + n:
                start += b
                break
            below += n
        else:
            raise ValueError(f"asked for {k} rows of a smaller table")
        if n <= COLLECT_LIMIT or len(start) == HASH_DIGITS:
            rows = keyed.where(F.col("_h").startswith(start)).collect()
            return sorted((r["_h"], r["_key"]) for r in rows)[rank - below]


def train_test_split(df: DataFrame, key: str = "Id", test_size: float = 0.2, seed: int = 42, n: int | None = None) -> DataFrame:
    """``df`` with ``is_test``: exactly ``ceil(test_size * n)`` rows are true.

    The key must be unique and non-null (see ``validate_sales``).
    """
    n = df.count() if n is None else n
    k = held_out_rows(n, test_size)
    cut = split_cut(df, key, k, seed)
    if cut is None:
        return df.withColumn("is_test", F.lit(False))
    h_cut, key_cut = cut
    h = split_hash(key, seed)
    is_test = (h < F.lit(h_cut)) | ((h == F.lit(h_cut)) & (F.col(key) <= F.lit(key_cut)))
    return df.withColumn("is_test", is_test)
