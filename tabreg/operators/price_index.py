"""A monthly price index for like houses.

The mix of houses sold changes from month to month, so average prices move even where
no house gets dearer.  Here the logarithm of the price is explained by the areas, the
neighbourhood, the style and the month together; what is left to the month is the index.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

#: Part of the largest eigenvalue below which a direction counts as not determined by the sales.
UNDETERMINED = 1e-10


def _moments(sales: DataFrame, groups: list[str], amounts: list[str], target: str) -> list[Row]:
    """Sums over the sales of every group, every pair of groups and all, in one pass.

    The rows returned number at most the pairs of names and months, whatever the number of sales.
    """
    columns = [F.col(c) for c in groups]
    singles = [[c] for c in columns]
    pairs = [[a, b] for i, a in enumerate(columns) for b in columns[i + 1 :]]
    values = [*amounts, target]
    sums = [F.sum(c).alias(f"sum_{c}") for c in values]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for i, a in enumerate(values) for b in values[i:]]
    return sales.groupingSets([[], *singles, *pairs], *columns).agg(*[F.grouping(c).alias(f"without_{c}") for c in groups], F.count("*").alias("n"), *sums).collect()


def _differences(matrix: np.ndarray, right: np.ndarray, first: int, others: list[int]) -> list[float | None]:
    """Coefficients of ``others`` minus that of ``first`` in a least-squares fit; None where it is not determined."""
    scale = 1 / np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    values, vectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    determining = values > UNDETERMINED * values.max()
    used = vectors[:, determining]
    fitted = scale * (used @ ((used.T @ (right * scale)) / values[determining]))
    found = []
    for other in others:
        contrast = np.zeros(len(right))
        contrast[other] += scale[other]
        contrast[first] -= scale[first]
        rest = contrast - used @ (used.T @ contrast)
        determined = np.linalg.norm(rest) <= 1e-6 * max(np.linalg.norm(contrast), 1e-300)
        found.append(float(fitted[other] - fitted[first]) if determined else None)
    return found


def price_index(sales: DataFrame, amounts: list[str], groups: list[str], month: str, log_price: str) -> DataFrame:
    """One row per month with sales: ``month``, ``n_sales`` and ``price_index``, which is 100 in the earliest month.

    ``amounts`` are numbers without nulls, best centred and scaled; ``groups`` and ``month`` get an effect
    for each of their values, none of them null.  The index is null for months that share no names with the earliest one, not
    even through other months, as nothing then tells the month's effect from the names'.
    """
    dimensions = [*groups, month]
    rows = _moments(sales, dimensions, amounts, log_price)
    levels = sorted({(i, r[d]) for r in rows for i, d in enumerate(dimensions) if not r[f"without_{d}"]})
    place = {level: len(amounts) + i for i, level in enumerate(levels)}
    matrix, right = np.zeros((len(amounts) + len(levels),) * 2), np.zeros(len(amounts) + len(levels))
    counts = {}
    for r in rows:
        at = [place[i, r[d]] for i, d in enumerate(dimensions) if not r[f"without_{d}"]]
        if len(at) == 2:
            matrix[at[0], at[1]] = matrix[at[1], at[0]] = r["n"]
        elif len(at) == 1:
            matrix[at[0], at[0]], right[at[0]], counts[at[0]] = r["n"], r[f"sum_{log_price}"], r["n"]
            for k, amount in enumerate(amounts):
                matrix[at[0], k] = matrix[k, at[0]] = r[f"sum_{amount}"]
        elif r["n"]:
            for k, amount in enumerate(amounts):
                right[k] = r[f"sum_{amount}_{log_price}"]
                for j, other in enumerate(amounts[k:], k):
                    matrix[k, j] = matrix[j, k] = r[f"sum_{amount}_{other}"]
    months = [(value, place[i, value]) for i, value in levels if i == len(groups)]
    effects = _differences(matrix, right, months[0][1], [at for _, at in months]) if months else []
    found = [(value, counts[at], None if e is None else float(100 * np.exp(e))) for (value, at), e in zip(months, effects)]
    schema = StructType([sales.schema[month], StructField("n_sales", LongType()), StructField("price_index", DoubleType())])
    return sales.sparkSession.createDataFrame(found, schema)
