"""Feature preparation: median and mode fills, standard scaling, ordinal label codes.

``fit_preparation`` learns the fitted state in a handful of passes over the
input, each an aggregate whose result is small:

1. counts, minima and maxima of every feature (one pass);
2. exact medians of the continuous features (range-narrowing passes);
3. value counts of the categorical features (one grouped aggregate with a
   map-side partial step), from which modes and dictionaries follow;
4. means and population deviations of the filled continuous values (one pass).

``PreparationModel.transform`` then prepares any table in a single projection:
fills and scaling are column arithmetic with literals, and codes come from a join
with the dictionary, a stored table whose size tells Spark how to join it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.quantiles import column_stats, exact_medians
from tabreg.operators.profile import stacked_text
from tabreg.session import checkpoint_root, new_work_dir, small_table, write_table
from tabreg.spec import FeatureSpec

# Dictionary entries that one task numbers.
ENTRIES_PER_TASK = 1_000_000


@dataclass
class PreparationModel:
    """Fitted preparation state; small enough to live on the driver except the dictionary."""

    spec: FeatureSpec
    medians: dict[str, float | None]
    modes: dict[str, str]
    n_filled: dict[str, int]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    minima: dict[str, float | None]
    maxima: dict[str, float | None]
    dictionary: DataFrame  # column, value, code, n_classes
    dictionary_size: int

    # ----- fills -------------------------------------------------------------
    def filled_continuous(self, c: str) -> Column:
        m = self.medians[c]
        raw = F.col(f"`{c}`").cast("double")
        raw = F.when(F.isnan(raw), F.lit(None)).otherwise(raw)
        return raw if m is None else F.coalesce(raw, F.lit(float(m)))

    def filled_categorical(self, c: str) -> Column:
        return F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(self.modes[c]))

    def fill(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        keep = keep if keep is not None else [self.spec.key]
        cols = [F.col(f"`{k}`") for k in keep]
        cols += [self.filled_continuous(c).alias(c) for c in self.spec.continuous]
        cols += [self.filled_categorical(c).alias(c) for c in self.spec.categorical]
        return df.select(*cols)

    # ----- scaling -----------------------------------------------------------
    def scaled(self, c: str) -> Column:
        x = self.filled_continuous(c)
        lo, hi, mean, std = self.minima[c], self.maxima[c], self.means[c], self.stds[c]
        if lo is None or lo == hi or not std:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(mean))) / F.lit(float(std))

    # ----- codes -------------------------------------------------------------
    def _encode(self, df: DataFrame, passthrough: list[str]) -> DataFrame:
        """Scaled and coded columns; codes are NULL for values absent from the dictionary."""
        spec = self.spec
        base = df.select(
            *[F.col(f"`{p}`") for p in passthrough],
            *[self.scaled(c).alias(f"{c}_scaled") for c in spec.continuous],
            *[self.filled_categorical(c).alias(f"_{c}_filled") for c in spec.categorical],
        )
        coded = base
        for c in spec.categorical:
            d = self.dictionary.where(F.col("column") == c).select(
                F.col("value").alias(f"_{c}_filled"), F.col("code").alias(f"{c}_encoded")
            )
            coded = coded.join(d, f"_{c}_filled", "left")
        return coded

    def transform(self, df: DataFrame, passthrough: list[str] | None = None, on_unseen: str = "error"):
        """Prepare ``df``: key and ``passthrough`` columns, scaled then encoded features.

        ``on_unseen``: ``'error'`` raises at execution when a filled category is
        not in the dictionary; ``'quarantine'`` returns ``(prepared, unseen)``
        where ``unseen`` holds the rows left out; ``'keep'`` leaves NULL codes.
        """
        spec = self.spec
        passthrough = passthrough if passthrough is not None else [spec.key]
        coded = self._encode(df, passthrough)
        out_cols = [F.col(f"`{p}`") for p in passthrough] + [F.col(c) for c in spec.matrix]
        missing = F.lit(False)
        for c in spec.categorical:
            missing = missing | F.col(f"{c}_encoded").isNull()
        if on_unseen == "keep":
            return coded.select(*out_cols)
        if on_unseen == "error":
            checked = coded.select(
                *[F.col(f"`{p}`") for p in passthrough],
                *[F.col(c) for c in spec.scaled],
                *[
                    F.when(
                        F.col(f"{c}_encoded").isNull(),
                        F.raise_error(F.concat(F.lit(f"unseen category in {c}: "), F.col(f"_{c}_filled"))),
                    )
                    .otherwise(F.col(f"{c}_encoded"))
                    .cast("bigint")
                    .alias(f"{c}_encoded")
                    for c in spec.categorical
                ],
            )
            return checked
        if on_unseen == "quarantine":
            prepared = coded.where(~missing).select(*out_cols)
            unseen = coded.where(missing)
            return prepared, unseen
        raise ValueError(f"unknown on_unseen mode {on_unseen!r}")

    def unseen_categories(self, df: DataFrame, key: str) -> DataFrame:
        """``(key, column, value)`` for every filled category value absent from the dictionary."""
        coded = self._encode(df, [key])
        arr = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"_{c}_filled").alias("value"),
                    F.col(f"{c}_encoded").isNull().alias("_unseen"),
                )
                for c in self.spec.categorical
            ]
        )
        return coded.select(key, F.inline(arr)).where("_unseen").select(key, "column", "value")

    # ----- reports -----------------------------------------------------------
    def fill_values(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.medians[c], None, self.n_filled[c]) for c in self.spec.continuous]
        rows += [(c, None, self.modes[c], self.n_filled[c]) for c in self.spec.categorical]
        return spark.createDataFrame(rows, "column string, fill_number double, fill_text string, n_filled bigint")

    def scaling_stats(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.means[c], self.stds[c], self.minima[c], self.maxima[c]) for c in self.spec.continuous]
        return spark.createDataFrame(rows, "column string, mean double, std_pop double, min double, max double")

    # ----- persistence -------------------------------------------------------
    def save(self, path: str) -> None:
        """Write the fitted state (statistics and dictionary) below ``path``."""
        spark = self.dictionary.sparkSession
        state = {
            "continuous": list(self.spec.continuous),
            "categorical": list(self.spec.categorical),
            "key": self.spec.key,
            "target": self.spec.target,
            "medians": self.medians,
            "modes": self.modes,
            "n_filled": self.n_filled,
            "means": self.means,
            "stds": self.stds,
            "minima": self.minima,
            "maxima": self.maxima,
            "dictionary_size": self.dictionary_size,
        }
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").json(f"{path}/state")
        self.dictionary.write.mode("overwrite").parquet(f"{path}/dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreparationModel":
        state = json.loads(spark.read.json(f"{path}/state").first()["state"])
        spec = FeatureSpec(
            key=state["key"],
            target=state["target"],
            continuous=tuple(state["continuous"]),
            categorical=tuple(state["categorical"]),
        )
        return cls(
            spec=spec,
            medians=state["medians"],
            modes=state["modes"],
            n_filled=state["n_filled"],
            means=state["means"],
            stds=state["stds"],
            minima=state["minima"],
            maxima=state["maxima"],
            dictionary=spark.read.parquet(f"{path}/dictionary"),
            dictionary_size=state["dictionary_size"],
        )


def _number_values(values: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Codes 0.. per column in code-point order of ``value``; adds ``code`` and ``n_classes``.

    Few values are numbered at once.  Many are range-partitioned on (column, value); each partition numbers its
    sorted rows locally and adds the count of the column's values in earlier
    partitions, so no task ever holds a whole large column.
    """
    spark = values.sparkSession
    n_classes = small_table(spark, list(sizes.items()), "column string, n_classes bigint")
    parts = max(1, sum(sizes.values()) // ENTRIES_PER_TASK)
    if parts == 1:
        code = (F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1).cast("bigint")
        return values.withColumn("code", code).join(F.broadcast(n_classes), "column").select("column", "value", "code", "n_classes")
    with_pid = values.repartitionByRange(parts, "column", "value").checkpoint().withColumn("_pid", F.spark_partition_id())
    counts = with_pid.groupBy("_pid", "column").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("column").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    local = Window.partitionBy("_pid", "column").orderBy("value")
    coded = (
        with_pid.withColumn("_local", F.row_number().over(local) - 1)
        .join(F.broadcast(offsets), ["_pid", "column"])
        .select("column", "value", (F.col("_offset") + F.col("_local")).cast("bigint").alias("code"))
    )
    return coded.join(F.broadcast(n_classes), "column").select("column", "value", "code", "n_classes")


def fit_preparation(df: DataFrame, spec: FeatureSpec) -> PreparationModel:
    """Fit fills, scaling and dictionaries of ``spec``'s features on ``df``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    cont, cat = list(spec.continuous), list(spec.categorical)

    stats = column_stats(df, cont) if cont else {}
    null_row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null{i}") for i, c in enumerate(cat)],
    ).first()
    n_rows = null_row["_rows"]
    n_filled = {c: n_rows - stats[c].count for c in cont}
    n_filled.update({c: null_row[f"_null{i}"] for i, c in enumerate(cat)})
    medians = exact_medians(df, cont, stats) if cont else {}

    # Value counts of the categorical features: modes and dictionaries.
    modes: dict[str, str] = {}
    sizes: dict[str, int] = {}
    if cat:
        counts = (
            stacked_text(df, cat)
            .where(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .checkpoint()
        )
        mode_rows = counts.groupBy("column").agg(
            F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("best"),
            F.count(F.lit(1)).alias("n_values"),
        ).collect()
        found = {r["column"]: (r["best"]["value"], r["n_values"]) for r in mode_rows}
        modes = {c: found[c][0] if c in found else spec.unknown_category for c in cat}
        sizes = {c: found[c][1] if c in found else 0 for c in cat}
        values = counts.select("column", "value")
        # A column without values fills every row with the default, which becomes its only class.
        empty = [c for c in cat if sizes[c] == 0 and n_rows > 0]
        if empty:
            values = values.unionByName(spark.createDataFrame([(c, spec.unknown_category) for c in empty], "column string, value string"))
            for c in empty:
                sizes[c] = 1
        dictionary = write_table(_number_values(values, sizes), new_work_dir(spark, "dictionary"))
    else:
        dictionary = spark.createDataFrame([], "column string, value string, code bigint, n_classes bigint")

    # Moments of the filled continuous values.
    means, stds, minima, maxima = {}, {}, {}, {}
    if cont:
        partial = PreparationModel(spec, medians, modes, n_filled, {}, {}, {}, {}, dictionary, sum(sizes.values()))
        aggs = []
        for i, c in enumerate(cont):
            x = partial.filled_continuous(c)
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        row = df.agg(*aggs).first()
        for i, c in enumerate(cont):
            means[c], stds[c], minima[c], maxima[c] = row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"]
    return PreparationModel(spec, medians, modes, n_filled, means, stds, minima, maxima, dictionary, sum(sizes.values()))


def impute_median(df: DataFrame, spec: FeatureSpec, model: PreparationModel | None = None) -> DataFrame:
    """Continuous features with gaps filled by their exact medians, as doubles."""
    model = model or fit_preparation(df, spec)
    return df.select(spec.key, *[model.filled_continuous(c).alias(c) for c in spec.continuous])


def impute_mode(df: DataFrame, spec: FeatureSpec, model: PreparationModel | None = None) -> DataFrame:
    """Categorical features with gaps filled by their most frequent value (smallest on ties)."""
    model = model or fit_preparation(df, spec)
    return df.select(spec.key, *[model.filled_categorical(c).alias(c) for c in spec.categorical])


def standard_scale(df: DataFrame, spec: FeatureSpec, model: PreparationModel | None = None) -> DataFrame:
    """Filled continuous features centred and divided by the population deviation."""
    model = model or fit_preparation(df, spec)
    return df.select(spec.key, *[model.scaled(c).alias(f"{c}_scaled") for c in spec.continuous])


def category_dictionary(df: DataFrame, spec: FeatureSpec, model: PreparationModel | None = None) -> DataFrame:
    """``(column, value, code, n_classes)``: filled values numbered in code-point order."""
    model = model or fit_preparation(df, spec)
    return model.dictionary


def label_encode(df: DataFrame, spec: FeatureSpec, model: PreparationModel | None = None) -> DataFrame:
    """Each filled categorical value replaced by its dictionary code."""
    model = model or fit_preparation(df, spec)
    prepared = model.transform(df, [spec.key], on_unseen="error")
    return prepared.select(spec.key, *spec.encoded)


def prepare_features(df: DataFrame, spec: FeatureSpec, model: PreparationModel | None = None) -> tuple[DataFrame, PreparationModel]:
    """The feature matrix (key, scaled, encoded, target) and its fitted state; no row is dropped."""
    model = model or fit_preparation(df, spec)
    prepared = model.transform(df, [spec.key, spec.target], on_unseen="error")
    return prepared.select(spec.key, *spec.matrix, spec.target), model


class FeaturePreparation(Estimator):
    """The preparation as a ``pyspark.ml`` estimator, for use in ML pipelines.

    ``fit`` learns fills, scaling and dictionaries of ``spec``'s features;
    the fitted model keeps every input column and adds the scaled and encoded ones.
    """

    def __init__(self, spec: FeatureSpec):
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> "PreparedFeatures":
        return PreparedFeatures(fit_preparation(dataset, self.spec))


class PreparedFeatures(Model):
    """Fitted :class:`FeaturePreparation`; ``state`` is the :class:`PreparationModel`."""

    def __init__(self, state: PreparationModel, on_unseen: str = "error"):
        super().__init__()
        self.state = state
        self.on_unseen = on_unseen

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.state.transform(dataset, list(dataset.columns), on_unseen=self.on_unseen)
