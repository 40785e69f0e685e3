"""Bootstrapped regression trees grown from sums over cells instead of from single rows.

Every feature is cut into a few bins, and rows with equal bins form a cell.  No split can part the
rows of a cell, so a tree needs only its sample's number of rows and sum of labels in each cell.  The
rows are read once to draw all samples; each tree is then grown by a task of its own from its cells,
whose number is bounded by the bins however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.quantiles import order_statistics, stacked_values

#: Rows whose samples are drawn at a time.
CHUNK = 100_000
#: Cells whose predictions a task remembers (16 bytes each).
MOST_KNOWN = 1_000_000

_CELLS = "tree int, place long, cells binary, weights binary, sums binary"
_TREE = "tree int, feature array<int>, threshold array<double>, below array<int>, value array<double>, gains array<double>"


def _mean_of_trees(trees: list[dict[str, np.ndarray]], x: np.ndarray, low: float, high: float) -> np.ndarray:
    """The mean prediction for each column of ``x``, which holds a line per feature."""
    n, values = x.shape[1], x.ravel()
    rows, total = np.arange(n), np.zeros(n)
    for tree in trees:
        # ``take`` on flat arrays is faster than indexing by feature and row.
        node, start = np.zeros(n, "int64"), tree["feature"].astype("int64") * n
        while True:
            value = values.take(start.take(node) + rows)
            after = tree["below"].take(node) + (value > tree["threshold"].take(node))
            if (after == node).all():
                break
            node = after
        total += tree["value"].take(node)
    return np.clip(total / len(trees), low, high)


def predictions(trees: list[dict[str, np.ndarray]], low: float, high: float, batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    """Mean predictions of batches of feature columns; rows that no tree can tell apart go through the trees once."""
    limits = [np.unique(np.concatenate([t["threshold"][(t["feature"] == f) & np.isfinite(t["threshold"])] for t in trees])) for f in range(len(trees[0]["gains"]))]
    steps = [math.prod(len(t) + 1 for t in limits[:f]) for f in range(len(limits) + 1)]
    known, means = np.empty(0, "int64"), np.empty(0)
    for columns in batches:
        x = _known(np.stack([c.to_numpy("float64", na_value=np.nan) for c in columns]))
        if steps[-1] >= 2**63:  # Too many cells to number them.
            yield pd.Series(_mean_of_trees(trees, x, low, high))
            continue
        numbers = sum(np.searchsorted(t, v) * step for t, v, step in zip(limits, x, steps))
        cells, first, of_row = np.unique(numbers, return_index=True, return_inverse=True)
        new = ~np.isin(cells, known)
        at, mean = np.searchsorted(known, cells), np.empty(len(cells))
        mean[~new] = means[at[~new]]
        mean[new] = _mean_of_trees(trees, x[:, first[new]], low, high)
        if len(known) < MOST_KNOWN:
            known, means = np.insert(known, at[new], cells[new]), np.insert(means, at[new], mean[new])
        yield pd.Series(mean[of_row])


@dataclass
class Forest:
    """Trees as arrays by node: values up to ``threshold`` go to node ``below``, others to the next one.

    A leaf leads to itself.  ``low`` and ``high`` are the smallest and largest label of the training rows.
    """

    trees: list[dict[str, np.ndarray]]
    low: float
    high: float

    @property
    def featureImportances(self):
        """Each feature's share in the reduction of squared error, as the mean of the trees that split."""
        # Tasks load this module too, and need nothing of pyspark.ml.
        from pyspark.ml.linalg import Vectors

        shares = [t["gains"] / t["gains"].sum() for t in self.trees if t["gains"].sum() > 0]
        total = np.sum(shares, axis=0) if shares else np.zeros(len(self.trees[0]["gains"]))
        return Vectors.dense(total / total.sum() if shares else total)

    def prediction(self, features: list[str] | tuple[str, ...]) -> Column:
        """The mean of the trees' predictions; a missing feature is an error."""
        trees, low, high = self.trees, self.low, self.high

        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            # Spark hands over a single column by itself.
            return predictions(trees, low, high, (b if isinstance(b, tuple) else (b,) for b in batches))

        return predicted(*[F.col(c).cast("double") for c in features])

    def save(self, path: str, spark: SparkSession) -> None:
        """Write one row per tree."""
        rows = [(i, *[t[c].tolist() for c in _ARRAYS], self.low, self.high) for i, t in enumerate(self.trees)]
        spark.createDataFrame(rows, f"{_TREE}, low double, high double").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls([_arrays(r) for r in rows], rows[0]["low"], rows[0]["high"])


_ARRAYS = {"feature": "int32", "threshold": "float64", "below": "int32", "value": "float64", "gains": "float64"}


def _arrays(row) -> dict[str, np.ndarray]:
    return {name: np.array(row[name], kind) for name, kind in _ARRAYS.items()}


def _known(x: np.ndarray) -> np.ndarray:
    if np.isnan(x).any():
        raise ValueError("a feature or label of the forest is missing or not a number")
    return x


def bin_limits(df: DataFrame, features: list[str], n_rows: int, bins: int) -> list[np.ndarray]:
    """The upper limit of every bin but the last of each feature.

    A feature with at most ``bins`` distinct values has a bin for each, others have bins of about equal numbers of rows.
    """
    place = F.row_number().over(Window.partitionBy("cid").orderBy("v"))
    first = stacked_values(df, features).distinct().withColumn("_place", place).where(F.col("_place") <= bins + 1)
    values: dict[int, list[float]] = {i: [] for i in range(len(features))}
    for r in first.collect():
        values[r["cid"]].append(r["v"])
    many = [c for i, c in enumerate(features) if len(values[i]) > bins]
    ranks = sorted({n_rows * i // bins for i in range(1, bins)})
    found = order_statistics(df, {c: ranks for c in many}) if many else {}
    limits = []
    for i, c in enumerate(features):
        v = np.sort(values[i])
        limits.append(np.unique([found[c, r] for r in ranks]) if c in many else (v[:-1] + v[1:]) / 2)
    return limits


def _poisson_table() -> np.ndarray:
    """How often a row is drawn, for each of 65,536 equally likely numbers (Poisson with mean 1)."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(upto, (np.arange(65536) + 0.5) / 65536).astype("uint8")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well scattered 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _joined(column, kind: str) -> np.ndarray:
    """The numbers held by all values of a binary column, in one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def sampled_cells(binned: DataFrame, width: int, trees: int) -> DataFrame:
    """Per tree, the cells of its bootstrap sample with their numbers of rows and sums of labels.

    ``binned`` has ``(cell, draw, label)`` with equal cells next to each other; ``draw`` decides about the row's samples.
    """

    def sums(cells: np.ndarray, draw: np.ndarray, label: np.ndarray, place: int) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(axis=1)])
        drawn, own = _poisson_table(), cells[starts]
        for tree in range(trees):
            if tree % 4 == 0:
                numbers = _mixed(draw + np.uint64((tree // 4 + 1) * 0x9E3779B97F4A7C15 % 2**64))
            times = drawn[(numbers >> np.uint64(16 * (tree % 4))) & np.uint64(0xFFFF)]
            weights = np.add.reduceat(times, starts, dtype="int64")
            totals = np.add.reduceat(times * label, starts)
            held = weights > 0
            row = [own[held].tobytes(), weights[held].astype("float64").tobytes(), totals[held].tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([tree], pa.int32()), pa.array([place], pa.int64()), *[pa.array([b], pa.binary()) for b in row]],
                names=["tree", "place", "cells", "weights", "sums"],
            )

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, place = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append((_joined(batch["cell"], "uint8").reshape(-1, width), batch["draw"].to_numpy().view("uint64"), batch["label"].to_numpy()))
            n += batch.num_rows
            if n >= CHUNK:
                yield from sums(*map(np.concatenate, zip(*held)), place)
                held, n, place = [], 0, place + 1
        if n:
            yield from sums(*map(np.concatenate, zip(*held)), place)

    return binned.mapInArrow(sample, _CELLS)


def grow_tree(
    cells: np.ndarray, weights: np.ndarray, sums: np.ndarray, limits: list[np.ndarray], max_depth: int, least: float
) -> dict[str, np.ndarray]:
    """One tree by squared error, level by level; each side of a split has ``least`` rows or more.

    ``cells`` holds a line of bins per feature.
    """
    bins = max(len(t) for t in limits) + 1
    mean = sums.sum() / weights.sum()
    # Labels count from their mean, so that squares of sums keep their digits.
    sums = sums - weights * mean
    noise = 1e-20 * weights.sum() * mean * mean
    feature, threshold, below, value = [], [], [], []
    gains = np.zeros(len(limits))
    node, n, first = np.zeros(len(weights), "int64"), 1, 0
    for depth in range(max_depth + 1):
        w, s = np.bincount(node, weights, n), np.bincount(node, sums, n)
        best, of, at = np.full(n, noise), np.zeros(n, "int64"), np.full(n, -1)
        for f in range(len(limits) if depth < max_depth else 0):
            place = node * bins + cells[f]
            wl = np.bincount(place, weights, n * bins).reshape(n, bins).cumsum(axis=1)[:, :-1]
            sl = np.bincount(place, sums, n * bins).reshape(n, bins).cumsum(axis=1)[:, :-1]
            wr, sr = w[:, None] - wl, s[:, None] - sl
            possible = (wl >= max(least, 1)) & (wr >= max(least, 1))
            gain = np.where(possible, sl**2 / np.maximum(wl, 1) + sr**2 / np.maximum(wr, 1) - (s**2 / w)[:, None], 0)
            if gain.shape[1]:
                top = gain.argmax(axis=1)
                better = gain[np.arange(n), top] > best
                best, of, at = np.where(better, gain[np.arange(n), top], best), np.where(better, f, of), np.where(better, top, at)
        split = at >= 0
        rank = np.cumsum(split) - 1
        feature.append(of)
        threshold.append(np.array([limits[f][b] if b >= 0 else np.inf for f, b in zip(of, at)]))
        below.append(np.where(split, first + n + 2 * rank, first + np.arange(n)))
        value.append(s / w + mean)
        np.add.at(gains, of[split], best[split])
        if not split.any():
            break
        kept = split[node]
        cells, weights, sums, node = cells[:, kept], weights[kept], sums[kept], node[kept]
        node = 2 * rank[node] + (cells[of[node], np.arange(len(node))] > at[node])
        first, n = first + n, 2 * int(split.sum())
    arrays = {"feature": feature, "threshold": threshold, "below": below, "value": value}
    return {name: np.concatenate(parts) for name, parts in arrays.items()} | {"gains": gains}


def grow_forest(
    train: DataFrame, features: list[str], label: str, key: str, trees: int, seed: int, max_depth: int, bins: int, least: int, rows_per_partition: int
) -> Forest:
    """Trees on bootstrap samples of ``train``, all features tried at every split.

    A row's samples follow from its key and the seed, and sums are taken in a fixed order, so the same
    rows give the same forest in any layout.
    """
    if not 2 <= bins <= 256:
        raise ValueError("a feature can have 2 to 256 bins")
    rows = train.select(F.xxhash64(F.lit(seed), key).alias("draw"), F.col(label).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in features])
    n_rows, low, high, mean = rows.agg(F.count(F.lit(1)), F.min("label"), F.max("label"), F.avg("label")).first()
    if not n_rows:
        raise ValueError("cannot fit a forest on an empty table")
    limits = bin_limits(rows, features, n_rows, bins)
    width = len(features)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _known(np.stack([batch[c].to_numpy(zero_copy_only=False) for c in [*features, "label"]]))
            cells = np.stack([np.searchsorted(t, v) for t, v in zip(limits, x)], axis=1).astype("uint8")
            ends = np.arange(len(cells) + 1, dtype="int32") * width
            cell = pa.Array.from_buffers(pa.binary(), len(cells), [None, pa.py_buffer(ends), pa.py_buffer(cells.tobytes())])
            yield pa.RecordBatch.from_arrays([cell, batch["draw"], batch["label"]], names=["cell", "draw", "label"])

    def grow(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("place")
        cells = _joined(sample["cells"], "uint8").reshape(-1, width)
        weights, sums = (_joined(sample[c], "float64") for c in ("weights", "sums"))
        if not len(weights):  # No row was drawn, which only a tiny table allows.
            cells, weights, sums = np.zeros((1, width), "uint8"), np.ones(1), np.array([mean])
        tree = grow_tree(np.ascontiguousarray(cells.T), weights, sums, limits, max_depth, least)
        return pa.table({"tree": sample["tree"][:1], **{name: [tree[name].astype(kind)] for name, kind in _ARRAYS.items()}})

    binned = rows.mapInArrow(cut, "cell binary, draw long, label double")
    binned = binned.repartition(max(1, -(-n_rows // rows_per_partition)), "cell").sortWithinPartitions("cell", "draw", "label")
    grown = sampled_cells(binned, width, trees).repartition("tree").groupBy("tree").applyInArrow(grow, _TREE)
    return Forest([_arrays(r) for r in sorted(grown.collect(), key=lambda r: r["tree"])], low, high)
