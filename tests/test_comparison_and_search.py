"""Nearest rows, quantiles of groups, names and the feature search against plain versions."""

import datetime
import math
import random

import numpy as np
import pytest
from tabreg.functions.quantiles import grouped_quantiles
from tabreg.operators import evaluate as ev
from tabreg.operators.feature_search import comoments, forward_steps
from tabreg.spec import FOREST, LINEAR


def test_group_quantiles_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr("tabreg.functions.quantiles.PAIRS_PER_TASK", 50)
    rng = np.random.default_rng(8)
    rows = [(g, float(np.round(v, 1))) for g, n in (("a", 700), ("b", 1), ("c", 2), (None, 31)) for v in rng.normal(0, 9, n)]
    table = spark.createDataFrame([*rows, ("a", None), ("d", None), ("a", float("nan"))], "g string, v double").repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r["g"]: r["quantiles"] for r in grouped_quantiles(table, "g", "v", probs).collect()}
    assert set(got) == {"a", "b", "c", None}
    for g, found in got.items():
        assert np.allclose(found, np.quantile([v for h, v in rows if h == g], probs), rtol=0, atol=1e-12)


def test_feature_search_equals_refitting_every_candidate(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 1, (400, 6))
    x[:, 3] += 1e6
    x[:, 4] = x[:, 1] * 2  # explained by an earlier one
    x[:, 5] = 7.0
    y = 1e5 + 900 * x[:, 1] + 500 * x[:, 0] - 300 * x[:, 2] + rng.normal(0, 400, 400)
    names = [f"f{i}" for i in range(6)]
    table = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], ", ".join(f"{n} double" for n in [*names, "y"])).repartition(3)
    matrix = comoments(table, [*names, "y"])
    centred = np.column_stack([x, y]) - np.column_stack([x, y]).mean(0)
    assert np.allclose(matrix, centred.T @ centred, rtol=1e-9, atol=1e-4)

    def r2(columns):
        a = np.column_stack([centred[:, columns], np.ones(len(x))])
        rest = centred[:, -1] - a @ np.linalg.lstsq(a, centred[:, -1], rcond=None)[0]
        return 1 - (rest @ rest) / (centred[:, -1] @ centred[:, -1])

    chosen, last = [], 0.0
    for step, name, found in forward_steps(matrix, names):
        every = {c: r2([*chosen, c]) for c in range(5) if c not in chosen}
        best = min(c for c, v in every.items() if v >= max(every.values()) - 1e-9)
        assert (step, name) == (len(chosen) + 1, names[best]) and math.isclose(found, every[best], abs_tol=1e-9) and found > last
        chosen, last = [*chosen, best], found
    assert len(chosen) == 4 and chosen[0] == 1


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(LINEAR, 1, 100.0, 110.0), (LINEAR, 2, 300.0, 250.0), (FOREST, 1, 100.0, 90.0), (FOREST, 2, 300.0, 320.0), (FOREST, 3, 0.0, 0.0)]
    return spark.createDataFrame(rows, "model string, Id long, actual double, prediction double")


def test_chart_points_carry_the_line_and_the_score(spark, predictions):
    scores = spark.createDataFrame([(LINEAR, 0.15), (FOREST, 0.07)], "model string, rmsle double")
    got = sorted(tuple(r) for r in ev.predicted_vs_actual(predictions, scores).collect())
    assert got == [
        (LINEAR, 1, 100.0, 110.0, 100.0, 300.0, 0.15), (LINEAR, 2, 300.0, 250.0, 100.0, 300.0, 0.15),
        (FOREST, 1, 100.0, 90.0, 0.0, 300.0, 0.07), (FOREST, 2, 300.0, 320.0, 0.0, 300.0, 0.07), (FOREST, 3, 0.0, 0.0, 0.0, 300.0, 0.07),
    ]
