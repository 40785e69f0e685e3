"""Least squares and a random forest on the prepared features.

Least squares is one aggregate: the population co-moments of the features and
the target (``covar_pop`` merges partial moments stably across tasks), solved
on the driver as a tiny k x k system.  A least-squares solve of the centred
normal equations gives the minimum-norm coefficients when features are
collinear.  Predictions are a column expression, so they stay inside
whole-stage code generation and also work on streams.

The forest has bootstrap samples, squared error splits and all features tried at
every split; :mod:`tabreg.operators.forest` grows it from sums over binned rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.forest import Forest, grow_forest


@dataclass
class LinearFit:
    """Intercept and coefficients of an unregularised least-squares fit."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    n_rows: int

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for c, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * F.col(c).cast("double")
        return expr

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the fit as one JSON row, whose decimal numbers read back as the same doubles."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "state string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearFit":
        state = json.loads(spark.read.json(path).first()["state"])
        return cls(tuple(state["features"]), state["intercept"], tuple(state["coefficients"]), state["n_rows"])

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(c, float(b)) for c, b in zip(self.features, self.coefficients)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def fit_linear(train: DataFrame, features: list[str] | tuple[str, ...], target: str) -> LinearFit:
    """Least squares with an intercept and no penalty, from one aggregate pass."""
    features = list(features)
    cols = features + [target]
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(x[c]).alias(f"m_{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(x[a], x[cols[j]]).alias(f"c_{i}_{j}"))
    row = train.agg(*aggs).first()
    n = row["n"]
    if not n:
        raise ValueError("cannot fit least squares on an empty table")
    k = len(features)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    means = np.array([row[f"m_{i}"] for i in range(k + 1)])
    gram, cross = cov[:k, :k], cov[:k, k]
    beta = np.linalg.lstsq(gram, cross, rcond=None)[0] if k else np.zeros(0)
    intercept = means[k] - float(np.dot(means[:k], beta))
    return LinearFit(tuple(features), float(intercept), tuple(float(b) for b in beta), int(n))


@dataclass
class ForestParams:
    num_trees: int = 100
    seed: int = 42
    max_depth: int = 10
    max_bins: int = 64
    min_instances_per_node: int = 1
    # Rows whose samples one task draws.  The partitions follow from the data alone, so the
    # same rows give the same forest on any cluster.
    rows_per_partition: int = 100_000


def fit_forest(train: DataFrame, features, target: str, key: str, params: ForestParams | None = None) -> Forest:
    """A regression forest on bootstrap samples, all features tried per split."""
    p = params or ForestParams()
    return grow_forest(
        train, list(features), target, key, p.num_trees, p.seed, p.max_depth, p.max_bins, p.min_instances_per_node, p.rows_per_partition
    )


def forest_predictions(model: Forest, df: DataFrame, features, output: str = "prediction") -> DataFrame:
    """``df`` with the forest's prediction."""
    return df.withColumn(output, model.prediction(features))


def predict(model, df: DataFrame, features, output: str = "prediction") -> DataFrame:
    if isinstance(model, LinearFit):
        return model.transform(df, output)
    return forest_predictions(model, df, features, output)
