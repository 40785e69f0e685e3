"""Exact and approximate quantiles of numeric columns, computed by distributed passes.

Spark's exact ``percentile`` aggregate keeps every distinct value of a column
in one buffer of the final task.  For a global quantile over a huge table this
module instead narrows a value range pass by pass: each pass counts the rows of
the candidate range in equal-width buckets (a small grouped aggregate with a
map-side partial step), keeps the bucket holding the wanted rank, and stops once
that bucket holds one distinct value or few enough rows to collect.  Only bucket
counts, never the column, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import checkpoint_root, small_table

BUCKETS = 4096
COLLECT_LIMIT = 200_000


@dataclass
class ColumnStats:
    count: int
    minimum: float | None
    maximum: float | None


def stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ``(cid, v)``: the non-null, non-NaN values of each column as doubles."""
    arr = F.array(
        *[F.struct(F.lit(i).alias("cid"), F.col(f"`{c}`").cast("double").alias("v")) for i, c in enumerate(columns)]
    )
    return df.select(F.inline(arr)).where(F.col("v").isNotNull() & ~F.isnan("v"))


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, ColumnStats]:
    """Count, minimum and maximum of the non-null values of each column, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        v = F.when(F.isnan(v), F.lit(None)).otherwise(v)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: ColumnStats(row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def order_statistics(
    df: DataFrame,
    wanted: dict[str, list[int]],
    stats: dict[str, ColumnStats] | None = None,
    buckets: int = BUCKETS,
    collect_limit: int = COLLECT_LIMIT,
) -> dict[tuple[str, int], float]:
    """Value at each 0-based rank among the sorted non-null values of each column.

    ``wanted`` maps a column to the ranks wanted in it.  Returns
    ``{(column, rank): value}``.  However many ranks are wanted, a pass brings about ``buckets`` counts
    per column or ``collect_limit`` values to the driver, and compares a value only with ranges near it.
    """
    columns = list(wanted)
    if stats is None:
        stats = column_stats(df, columns)
    spark = df.sparkSession
    stacked = _with_cells(stacked_values(df, columns), [stats[c] for c in columns], buckets)

    # One target per (column, rank): current value range and rows below it.
    targets = []
    for cid, c in enumerate(columns):
        st = stats[c]
        for r in sorted(set(wanted[c])):
            if not 0 <= r < st.count:
                raise ValueError(f"rank {r} outside the {st.count} values of {c}")
            targets.append({"col": c, "cid": cid, "rank": r, "lo": st.minimum, "hi": st.maximum, "below": 0, "cell": None})
    result: dict[tuple[str, int], float] = {}

    def settle():
        for t in list(targets):
            if t["lo"] == t["hi"]:
                result[(t["col"], t["rank"])] = t["lo"]
                targets.remove(t)

    settle()
    while targets:
        to_collect = [t for t in targets if t.get("collect")]
        if to_collect:
            _collect_exact(spark, stacked, to_collect, result)
            for t in to_collect:
                targets.remove(t)
            continue
        ranges, numbers = _ranges(spark, targets)
        n_ranges = max(numbers) + 1
        parts = buckets if targets[0]["cell"] is None else max(2, buckets * len(columns) // n_ranges)
        hist = (
            _inside(stacked, ranges, targets)
            .groupBy("tid", _bucket(F.col("lo"), F.col("hi"), parts).alias("b"))
            .agg(F.count("*").alias("n"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
            .collect()
        )
        by_target: dict[int, list] = {}
        for row in hist:
            by_target.setdefault(row["tid"], []).append(row)
        for i, t in zip(numbers, targets):
            rows = sorted(by_target.get(i, []), key=lambda r: r["b"])
            below = t["below"]
            for row in rows:
                if t["rank"] < below + row["n"]:
                    t["lo"], t["hi"], t["below"] = row["bmin"], row["bmax"], below
                    t["cell"] = row["b"] if t["cell"] is None else t["cell"]
                    if row["bmin"] != row["bmax"] and row["n"] <= max(1, collect_limit // len(targets)):
                        t["collect"] = True
                    break
                below += row["n"]
            else:
                raise RuntimeError("rank not found; the input changed between passes")
        settle()
    return result


def _bucket(lo: Column, hi: Column, buckets: int) -> Column:
    """The bucket of ``v`` among so many of equal width between two values."""
    place = F.floor((F.col("v") - lo) / (hi - lo) * F.lit(buckets)).cast("int")
    return F.least(place, F.lit(buckets - 1))


def _with_cells(stacked: DataFrame, stats: list[ColumnStats], buckets: int) -> DataFrame:
    """Adds ``cell``: the bucket of each value in the first pass, by which later passes find the ranges near it."""
    cell = F.lit(None).cast("int")
    for cid, st in enumerate(stats):
        if st.minimum != st.maximum:
            cell = F.when(F.col("cid") == cid, _bucket(F.lit(st.minimum), F.lit(st.maximum), buckets)).otherwise(cell)
    return stacked.withColumn("cell", cell)


def _ranges(spark, targets: list[dict]) -> tuple[DataFrame, list[int]]:
    """The value ranges to look into, each once however many ranks lie in it, and the range of each target."""
    numbers: dict[tuple, int] = {}
    of_target = [numbers.setdefault((t["cid"], t["cell"], float(t["lo"]), float(t["hi"])), len(numbers)) for t in targets]
    return small_table(spark, [(i, *r) for r, i in numbers.items()], "tid int, cid int, cell int, lo double, hi double"), of_target


def _inside(stacked: DataFrame, ranges: DataFrame, targets: list[dict]) -> DataFrame:
    """The values inside each range.  In the first pass a range is a whole column."""
    if targets[0]["cell"] is None:
        return stacked.drop("cell").join(F.broadcast(ranges.drop("cell")), "cid")
    near = stacked.join(F.broadcast(ranges), ["cid", "cell"])
    return near.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))


def _collect_exact(spark, stacked: DataFrame, targets: list[dict], result: dict) -> None:
    ranges, numbers = _ranges(spark, targets)
    rows = _inside(stacked, ranges, targets).select("tid", "v").collect()
    values: dict[int, list[float]] = {}
    for row in rows:
        values.setdefault(row["tid"], []).append(row["v"])
    for i, t in zip(numbers, targets):
        vs = sorted(values.get(i, []))
        result[(t["col"], t["rank"])] = vs[t["rank"] - t["below"]]


def interpolated_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    stats: dict[str, ColumnStats] | None = None,
) -> dict[str, list[float | None]]:
    """Quantiles interpolated linearly at position ``q * (count - 1)`` of the sorted values.

    A column without values gives None.  The median of an even count is the
    mean of the two middle values.
    """
    if stats is None:
        stats = column_stats(df, columns)
    wanted: dict[str, list[int]] = {}
    for c in columns:
        n = stats[c].count
        if n:
            wanted[c] = sorted({r for q in probs for r in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))})
    found = order_statistics(df, wanted, stats) if wanted else {}
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = stats[c].count
        vals: list[float | None] = []
        for q in probs:
            if not n:
                vals.append(None)
                continue
            pos = q * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = found[(c, lo)], found[(c, hi)]
            frac = pos - lo
            vals.append(a if lo == hi or a == b else (a + b) / 2.0 if frac == 0.5 else a + (b - a) * frac)
        out[c] = vals
    return out


def exact_medians(df: DataFrame, columns: list[str], stats=None) -> dict[str, float | None]:
    return {c: v[0] for c, v in interpolated_quantiles(df, columns, [0.5], stats).items()}


# Rank error of the approximate quantiles: 1 / APPROX_ACCURACY of the row count.
APPROX_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = APPROX_ACCURACY):
    """Quantiles from Spark's mergeable quantile sketch, rank error at most count / accuracy."""
    row = df.agg(
        *[
            F.percentile_approx(F.col(f"`{c}`").cast("double"), F.array(*[F.lit(float(q)) for q in probs]), accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)
        ]
    ).first()
    return {c: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * len(probs)) for i, c in enumerate(columns)}


# Distinct (group, value) pairs that one task ranks.
PAIRS_PER_TASK = 1_000_000


def _position(q: float) -> tuple[Column, Column, Column]:
    """Ranks around position ``q * (count - 1)`` of the sorted values, and the way from one to the other."""
    at = F.lit(q) * (F.col("_n") - 1)
    return F.floor(at), F.ceil(at), at - F.floor(at)


def grouped_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, interpolated linearly at position ``q * (count - 1)``.

    Values are first counted per ``(group, value)`` with a map-side partial
    aggregate, so a hot group is spread over many tasks by value.  Each pair
    then gets the range of ranks it covers: by range partitions on ``(group, value)`` whose
    per-partition counts give offsets, so no task holds a whole large group.  Each quantile picks the
    pairs covering the ranks around it.  Null and NaN values don't count; a null group is a
    group.  Output: ``group, quantiles`` (an array in the order of ``probs``).
    """
    checkpoint_root(df.sparkSession)
    v = F.col(f"`{value}`").cast("double")
    counts = (
        df.select(F.col(f"`{group}`").alias("_g"), v.alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy("_g", "_v")
        .agg(F.count(F.lit(1)).alias("_w"))
        .checkpoint()
    )
    parts = max(1, counts.count() // PAIRS_PER_TASK)
    with_pid = counts.repartitionByRange(parts, "_g", "_v").checkpoint().withColumn("_pid", F.spark_partition_id())
    per_part = with_pid.groupBy("_pid", "_g").agg(F.sum("_w").alias("_s"))
    earlier = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_s").over(earlier), F.lit(0))).drop("_s")
    running = Window.partitionBy("_pid", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_pid.withColumn("_local", F.sum("_w").over(running))
    off = offsets.select(F.col("_pid").alias("_opid"), F.col("_g").alias("_og"), "_off")
    ranked = (
        local.join(off, (local["_pid"] == off["_opid"]) & local["_g"].eqNullSafe(off["_og"]))
        .withColumn("_end", F.col("_off") + F.col("_local"))
        .select("_g", "_v", "_w", "_end")
    )
    totals = counts.groupBy(F.col("_g").alias("_tg")).agg(F.sum("_w").alias("_n"))
    start = F.col("_end") - F.col("_w")

    def covers(r):
        return (start <= r) & (r < F.col("_end"))

    around = [_position(q) for q in probs]
    wanted = reduce(or_, [covers(lo) | covers(hi) for lo, hi, _ in around])
    picked = ranked.join(totals, ranked["_g"].eqNullSafe(totals["_tg"])).where(wanted)
    ends = picked.groupBy("_g").agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(covers(r), F.col("_v"))).alias(f"_{name}{i}") for i, (lo, hi, _) in enumerate(around) for name, r in (("a", lo), ("b", hi))],
    )
    between = []
    for i, (_, _, part) in enumerate(around):
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        between.append(F.when(a == b, a).when(part == 0.5, (a + b) / 2).otherwise(a + (b - a) * part))
    return ends.select(F.col("_g").alias(group), F.array(*between).alias("quantiles"))


def grouped_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for an even count)."""
    return grouped_quantiles(df, group, value, [0.5]).select(group, F.col("quantiles")[0].alias("median"))
