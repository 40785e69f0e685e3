"""Profiles of a table: missing values, distinct counts, summaries, histograms, frequent values.

Profiles describe raw values (before any fill).  Each one is a single pass or a
grouped aggregate with a map-side partial step; per-column results are turned
into rows with ``inline`` so nothing is assembled on the driver except the few
scalars that later expressions need (ranges of histograms, exact quantiles).
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.numeric import round_half_even
from tabreg.functions.quantiles import (
    APPROX_ACCURACY,
    ColumnStats,
    column_stats,
    grouped_medians,
    interpolated_quantiles,
    stacked_values,
)


def missing_value(df: DataFrame, c: str) -> Column:
    """Missing value test of a column: NULL, or NaN for floating-point columns."""
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def stacked_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ``(column, value)`` for each listed text column, nulls kept."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    return df.select(F.inline(arr))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, missing values and their share.  Empty text is not missing."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(missing_value(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)]
    row = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_null")) for i, c in enumerate(columns)])
    return (
        df.agg(*aggs)
        .select(F.col("_rows").alias("n_rows"), F.inline(row))
        .select(
            "column",
            F.col("n_rows").cast("bigint"),
            F.col("n_null").cast("bigint"),
            F.when(F.col("n_rows") > 0, F.col("n_null") / F.col("n_rows")).alias("null_share"),
        )
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values of each chosen feature."""
    return null_profile(df, columns).select("column", F.col("n_null").alias("n_missing"))


def category_cardinality(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values and nulls of each text column.

    Values are first reduced to distinct ``(column, value)`` pairs with a
    map-side partial aggregate, then counted per column.
    """
    columns = columns or string_columns(df)
    pairs = stacked_text(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = pairs.groupBy("column").agg(
        F.count("value").cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
    )
    return _in_column_order(found, columns)


def _in_column_order(found: DataFrame, columns: list[str]) -> DataFrame:
    order = found.sparkSession.createDataFrame([(i, c) for i, c in enumerate(columns)], "_pos int, column string")
    return F.broadcast(order).join(found, "column").orderBy("_pos").drop("_pos")


def approx_category_cardinality(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per text column, with exact null counts.

    Columns are stacked and grouped, so each column keeps one sketch per task
    (merged map-side) instead of one very wide aggregation buffer holding every
    column's sketch, whose generated code grows with all the registers.
    """
    columns = columns or string_columns(df)
    found = stacked_text(df, columns).groupBy("column").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_approx"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null"),
    )
    return _in_column_order(found, columns)


def _moments(df: DataFrame, columns: list[str]) -> list[dict]:
    """Count, mean, sample deviation, min and max of each column's non-null values, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    return [{k: row[f"{k}{i}"] for k in ("n", "mean", "std", "lo", "hi")} for i in range(len(columns))]


def _half_even(x: float | None, places: int) -> float | None:
    """Python twin of :func:`round_half_even` for driver-side scalars (same IEEE operations)."""
    if x is None:
        return None
    scale = float(10 ** places)
    return float(np.rint(x * scale) / scale)


def target_summary(df: DataFrame, target: str = "SalePrice") -> DataFrame:
    """Min, max, mean, exact median and sample deviation of the non-null target."""
    m = _moments(df, [target])[0]
    stats = {target: ColumnStats(m["n"], m["lo"], m["hi"])}
    median = interpolated_quantiles(df, [target], [0.5], stats)[target][0]
    return df.sparkSession.createDataFrame(
        [(m["lo"], m["hi"], m["mean"], median, m["std"])],
        "min_price double, max_price double, mean_price double, median_price double, std_price double",
    )


_DESCRIBE_SCHEMA = "column string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"


def _describe(df: DataFrame, columns: list[str], quartiles: dict[str, list] | None, places: int) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.avg(v).alias(f"_mean{i}"),
            F.stddev_samp(v).alias(f"_std{i}"),
            F.min(v).alias(f"_min{i}"),
            F.max(v).alias(f"_max{i}"),
        ]
        if quartiles is None:
            aggs.append(
                F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), APPROX_ACCURACY).alias(f"_q{i}")
            )

    def q(i, c, j):
        if quartiles is None:
            return F.col(f"_q{i}")[j]
        return F.lit(quartiles[c][j]).cast("double")

    def r(e):
        return round_half_even(e, places)

    row = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"_n{i}").cast("bigint").alias("count"),
                r(F.col(f"_mean{i}")).alias("mean"),
                r(F.col(f"_std{i}")).alias("std"),
                r(F.col(f"_min{i}")).alias("min"),
                r(q(i, c, 0)).alias("p25"),
                r(q(i, c, 1)).alias("p50"),
                r(q(i, c, 2)).alias("p75"),
                r(F.col(f"_max{i}")).alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(row))


def describe_features(df: DataFrame, columns: list[str], places: int = 2) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max, rounded."""
    moments = _moments(df, columns)
    stats = {c: ColumnStats(m["n"], m["lo"], m["hi"]) for c, m in zip(columns, moments)}
    quartiles = interpolated_quantiles(df, columns, [0.25, 0.5, 0.75], stats)
    rows = []
    for c, m in zip(columns, moments):
        q = quartiles[c]
        values = [m["mean"], m["std"], m["lo"], q[0], q[1], q[2], m["hi"]]
        rows.append((c, m["n"], *[_half_even(v, places) for v in values]))
    return df.sparkSession.createDataFrame(rows, _DESCRIBE_SCHEMA)


def approx_describe_features(df: DataFrame, columns: list[str], places: int = 2) -> DataFrame:
    """As :func:`describe_features`, with quartiles from a quantile sketch; one pass."""
    return _describe(df, columns, None, places)


def histogram(df: DataFrame, columns: list[str], bins: int = 30, transform=None, names: list[str] | None = None) -> DataFrame:
    """Equal-width histograms: ``(column, bin, lo_edge, hi_edge, n)``, empty bins kept.

    Bins run from the column minimum to its maximum; each is half-open except the
    last, which also holds the maximum.  A constant column is widened by 0.5
    each way and an empty one spans 0 to 1.  The bin index from the scaled
    offset is corrected against the edges, so values lying on an edge land in
    the bin the edge opens.  ``transform`` maps each column before binning.
    """
    names = names or columns
    spark = df.sparkSession
    values = df.select(*[(transform(F.col(f"`{c}`")) if transform else F.col(f"`{c}`")).alias(n) for c, n in zip(columns, names)])
    stats = column_stats(values, names)
    ranges = []
    for i, n in enumerate(names):
        st = stats[n]
        lo, hi = (0.0, 1.0) if not st.count else (st.minimum, st.maximum)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges.append((i, n, float(lo), float(hi)))
    rdf = spark.createDataFrame(ranges, "cid int, column string, lo double, hi double")
    lo, hi, v = F.col("lo"), F.col("hi"), F.col("v")
    w = (hi - lo) / F.lit(float(bins))
    raw = F.least(F.floor((v - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(bins - 1))
    down = F.when(v < lo + raw * w, raw - 1).otherwise(raw)
    up = F.when((down < bins - 1) & (v >= lo + (down + 1) * w), down + 1).otherwise(down)
    counts = (
        stacked_values(values, names)
        .join(F.broadcast(rdf), "cid")
        .select("cid", up.alias("bin"))
        .groupBy("cid", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = rdf.select("cid", "column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    b = F.col("bin")
    return (
        grid.join(counts, ["cid", "bin"], "left")
        .select(
            "column",
            b.cast("int").alias("bin"),
            (lo + b * w).alias("lo_edge"),
            (lo + (b + 1) * w).alias("hi_edge"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def log_histogram(df: DataFrame, target: str = "SalePrice", bins: int = 30) -> DataFrame:
    """Histogram of ``ln(1 + target)``, reported under the target's name."""
    return histogram(df, [target], bins, transform=lambda c: F.log1p(c.cast("double")))


def top_values(df: DataFrame, columns: list[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null values of each column; equal counts rank by value.

    The per-column window is limited to ``k`` rows before its shuffle
    (``WindowGroupLimit``), so a column with many values never lands in one task.
    """
    counts = (
        stacked_text(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column", F.col("rank").cast("int"), "value", F.col("n").cast("bigint"))


# Values whose counts the frequent-values sketch tracks; a count is off by at most
# 3.5 / (4 / 3 * TRACKED_VALUES) of the rows.
TRACKED_VALUES = 10_000


def approx_top_values(df: DataFrame, columns: list[str], k: int = 5, tracked: int = TRACKED_VALUES) -> DataFrame:
    """Approximate most frequent values from one sketch of bounded size per column and task."""
    values = stacked_text(df, columns).where(F.col("value").isNotNull())
    top = values.groupBy("column").agg(F.expr(f"approx_top_k(value, {k}, {tracked})").alias("top"))
    found = top.select("column", F.inline("top")).select("column", F.col("item").alias("value"), F.col("count").alias("n_approx"))
    w = Window.partitionBy("column").orderBy(F.col("n_approx").desc(), F.col("value"))
    return found.select("column", F.row_number().over(w).alias("rank"), "value", F.col("n_approx").cast("bigint"))


def group_price_summary(df: DataFrame, group: str = "Neighborhood", target: str = "SalePrice") -> DataFrame:
    """Per group value (as stored): rows, priced rows, and min, max, mean and exact median price.

    Medians come from :func:`tabreg.functions.quantiles.grouped_medians`, which
    never gathers a group's values in one task.
    """
    t = F.col(target).cast("double")
    stats = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sales"),
        F.count(t).cast("bigint").alias("n_priced"),
        F.min(t).alias("min_price"),
        F.max(t).alias("max_price"),
        F.avg(t).alias("mean_price"),
    )
    medians = grouped_medians(df, group, target).withColumnRenamed("median", "median_price")
    return stats.join(medians, stats[group].eqNullSafe(medians[group]), "left").select(
        stats[group], "n_sales", "n_priced", "min_price", "max_price", "mean_price", "median_price"
    )


def normal_form_udf():
    """Pandas UDF: NFC form, trimmed, inner white space collapsed to one space, case-folded.

    Built as a closure so the function travels to the Python workers by value.
    """

    def normal_forms(s: pd.Series) -> pd.Series:
        def norm(v):
            if v is None:
                return None
            return " ".join(unicodedata.normalize("NFC", v).split()).casefold()

        return s.map(norm)

    return F.pandas_udf(normal_forms, T.StringType())


def category_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stored values that share a normal form (NFC, trimmed, inner spaces collapsed, case-folded).

    The normal form is computed once per distinct ``(column, value)``, after a
    grouped count, so the Python step sees distinct values only.
    """
    counts = (
        stacked_text(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal_form", normal_form_udf()("value"))
    )
    w = Window.partitionBy("column", "normal_form")
    return (
        counts.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("column", "normal_form", "value", F.col("n").cast("bigint"))
    )


def preview(df: DataFrame, key: str = "Id", n: int = 5) -> DataFrame:
    """The first ``n`` rows by key (a top-k, not a sort of the table)."""
    return df.orderBy(key).limit(n)
