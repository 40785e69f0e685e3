"""The forest's trees: best splits, bootstrap samples and cells that don't grow in number with the rows."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tabreg.operators import forest as fo
from tabreg.operators.forest import grow_forest, grow_tree, sampled_cells


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 8, (2, 400)), rng.normal(size=400)
    y += 3 * (x[1] > 4)
    limits = [np.arange(7) + 0.5] * 2
    tree = grow_tree(x.astype("uint8"), np.ones(400), y, limits, 1, 1)

    def error(f, t):
        return sum(((part - part.mean()) ** 2).sum() for part in (y[x[f] <= t], y[x[f] > t]))

    best = min(((f, t) for f in range(2) for t in range(7)), key=lambda s: error(*s))
    assert (tree["feature"][0], tree["threshold"][0]) == (best[0], best[1] + 0.5)
    assert np.allclose(tree["value"], [y.mean(), y[x[best[0]] <= best[1]].mean(), y[x[best[0]] > best[1]].mean()])
    assert np.isclose(tree["gains"].sum(), ((y - y.mean()) ** 2).sum() - error(*best))


def test_trees_get_cells_not_rows(spark):
    sizes = []
    for n in (4_000, 40_000):
        rows = spark.range(n).select(
            F.unhex(F.lpad(F.hex(F.col("id") % 20), 2, "0")).alias("cell"), F.xxhash64("id").alias("draw"), F.lit(1.5).alias("label")
        )
        cells = sampled_cells(rows.repartition(3, "cell").sortWithinPartitions("cell"), 1, 6).collect()
        drawn = {t: sum(np.frombuffer(r["weights"]).sum() for r in cells if r["tree"] == t) for t in range(6)}
        sums = {t: sum(np.frombuffer(r["sums"]).sum() for r in cells if r["tree"] == t) for t in range(6)}
        assert all(abs(w / n - 1) < 0.1 and sums[t] == 1.5 * w for t, w in drawn.items())
        assert len(set(drawn.values())) > 1
        sizes.append(sum(len(r["cells"]) for r in cells))
    assert sizes == [120, 120]


def test_many_values_and_constant_labels(spark):
    df = spark.range(3000).select("id", (F.col("id") * 0.37).alias("x"), F.col("id").cast("double").alias("y"), F.lit(0.1).alias("same"))
    forest = grow_forest(df, ["x"], "y", "id", 10, 42, 10, 64, 1, 100_000)
    worst = df.select(F.max(F.abs(forest.prediction(["x"]) - F.col("y")))).first()[0]
    assert worst < 2 * 3000 / 64
    flat = grow_forest(df, ["x"], "same", "id", 3, 42, 10, 64, 1, 100_000)
    assert all(len(t["value"]) == 1 for t in flat.trees)
    assert {r[0] for r in df.select(flat.prediction(["x"])).collect()} == {0.1}


def test_rows_with_equal_bins_go_through_the_trees_once(monkeypatch):
    rng = np.random.default_rng(3)
    cells = rng.integers(0, 8, (2, 500))
    trees = [grow_tree(cells.astype("uint8"), np.ones(500), rng.normal(size=500) + cells[0], [np.arange(7) + 0.5] * 2, 5, 1) for _ in range(3)]
    x, asked, mean = rng.uniform(-1, 9, (2, 6000)), [], fo._mean_of_trees
    expected = mean(trees, x, -9.0, 9.0)
    monkeypatch.setattr(fo, "_mean_of_trees", lambda trees, x, low, high: asked.append(x.shape[1]) or mean(trees, x, low, high))
    batches = [tuple(pd.Series(v) for v in part) for part in np.split(x, 6, axis=1)]
    found = np.concatenate(list(fo.predictions(trees, -9.0, 9.0, iter(batches))))
    assert (found == expected).all()
    assert sum(asked) <= 64
