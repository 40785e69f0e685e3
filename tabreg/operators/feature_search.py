"""Greedy forward selection of features for least squares, from one matrix of co-moments.

The matrix holds everything that a least-squares fit needs to know about the rows.  Taking a
feature in removes what it explains from the matrix (a Schur complement), after which the next
best feature can be read off directly.  The rows are never read again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least gain in r2 that counts; candidates closer than this tie.
GAIN = 1e-9
#: A candidate with less of its variance left is explained by those already chosen.
LEFT = 1e-12


def comoments(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Sums of products of deviations from the mean, for every pair of columns without nulls.

    Means come from a pass of their own, so products of deviations are summed, which loses no digits
    to large means.  Each task sends one matrix into a grouped sum; the driver gets one matrix.
    """
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    means = [m or 0.0 for m in values.agg(*[F.avg(c) for c in values.columns]).first()]
    k = len(columns)

    def products(batches):
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            rows = np.column_stack([*[c.to_numpy(zero_copy_only=False) - m for c, m in zip(batch.columns, means)], np.ones(batch.num_rows)])
            total += rows.T @ rows
        row, column = np.divmod(np.arange(total.size), k + 1)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total.ravel())], ["row", "col", "total"])

    total = np.zeros((k + 1, k + 1))
    for row, column, value in values.mapInArrow(products, "row long, col long, total double").groupBy("row", "col").agg(F.sum("total")).collect():
        total[row, column] = value
    n, sums = total[k, k], total[k, :k]
    return total[:k, :k] - np.outer(sums, sums) / n if n else total[:k, :k]


def forward_steps(matrix: np.ndarray, names: list[str], most: int = 10) -> list[tuple[int, str, float]]:
    """``(step, column, r2)``: each step adds the candidate that raises r2 most; the first name wins a tie.

    The last row and column of ``matrix`` belong to the target.  The search ends after ``most`` steps,
    or when no candidate raises r2 by more than ``GAIN``.
    """
    spread = np.sqrt(np.diag(matrix))
    if not spread[-1] > 0:
        return []
    left = matrix / np.outer(np.where(spread > 0, spread, 1), np.where(spread > 0, spread, 1))
    found = []
    while len(found) < most:
        own = np.diag(left)[:-1]
        gains = np.where(own > LEFT, left[:-1, -1] ** 2 / np.where(own > LEFT, own, 1), 0)
        if not len(gains) or gains.max() <= GAIN:
            break
        best = int(np.argmax(gains >= gains.max() - GAIN))
        left = left - np.outer(left[:, best], left[best]) / left[best, best]
        left[best], left[:, best] = 0, 0
        found.append((len(found) + 1, names[best], float(1 - left[-1, -1])))
    return found
