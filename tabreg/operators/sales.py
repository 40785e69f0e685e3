"""The sale feed: from received records to one current row per sale.

A sale can arrive many times: exact repeats, later corrections, and tied
versions received at the same instant.  ``latest_versions`` reduces the feed to
one state per key with a single grouped aggregate whose map-side partial step
collapses repeats before the shuffle, so even a key holding a large share of the
rows never moves all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.numeric import is_finite

def _micros(records: DataFrame, time_col: str) -> Column:
    """Microseconds since the epoch, strictly increasing with the time value.

    A timestamp_ntz is turned into a number from its own date and clock fields,
    never through the session time zone (where two local times can meet at a
    daylight-saving change).  A zoned timestamp is already an instant.
    """
    t = F.col(f"`{time_col}`")
    if isinstance(records.schema[time_col].dataType, T.TimestampType):
        return F.unix_micros(t)
    seconds = F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def _row_hashes(records: DataFrame, columns: list[str]) -> list[Column]:
    """96 bits of hashes over the values of some columns and over which of them are null, as ``_h1`` and ``_h2``."""
    values = [F.col(f"`{c}`") for c in columns]
    told_by = [*values, *[c.isNull() for c in values]]
    return [F.xxhash64(*told_by).alias("_h1"), F.hash(*told_by).alias("_h2")]


def latest_versions(
    records: DataFrame, key: str = "Id", time_col: str = "received_at", keep: list[str] | None = None
) -> DataFrame:
    """Per key: the latest record and whether its latest time holds two different rows.

    Two aggregates over the same group look at the latest time: ``hi`` is the
    greatest ``(time, row hash, row)`` and ``lo`` the smallest row hash at the
    greatest time.  They differ exactly when two or more distinct rows share the
    latest time.  Rows are told apart by 96 bits of hashes over every column and
    over which columns are null (the hashes themselves skip nulls), so only a hash
    collision hides a tie.  Exact repeats change neither aggregate, so they collapse for
    free, and ``lo`` stays a few bytes wide.  With ``keep``, only those columns are
    carried through the shuffle; all columns still decide what is a tie.
    Output: ``key, hi (struct), conflict``.
    """
    payload = [c for c in records.columns if c not in (key, time_col)]
    kept = [F.col(f"`{c}`") for c in payload if keep is None or c in keep]
    # Hashed before they are grouped, so that columns which are not kept are never sorted.
    rows = records.select(key, F.col(time_col).alias("_t"), *_row_hashes(records, payload), *kept)
    hi = F.max(F.struct("_t", "_h1", "_h2", *kept))
    lo = F.min(F.struct((-_micros(rows, "_t")).alias("_t"), "_h1", "_h2"))
    state = rows.groupBy(key).agg(hi.alias("hi"), lo.alias("lo"))
    same = (F.col("hi._h1") == F.col("lo._h1")) & (F.col("hi._h2") == F.col("lo._h2"))
    return state.select(key, "hi", (~same).alias("conflict"))


def current_rows(state: DataFrame, columns: list[str], key: str = "Id", time_col: str = "received_at") -> DataFrame:
    """Rows of keys without conflict, in the original column order."""
    exprs = [F.col(key) if c == key else F.col("hi._t").alias(time_col) if c == time_col else F.col(f"hi.`{c}`").alias(c) for c in columns]
    return state.where(~F.col("conflict")).select(*exprs)


def current_sales(
    records: DataFrame, key: str = "Id", time_col: str = "received_at", keep: list[str] | None = None
) -> DataFrame:
    """One current row per sale: latest received version wins; tied versions are left out.

    ``keep`` names the columns to return (all by default).
    """
    return current_rows(latest_versions(records, key, time_col, keep), keep or records.columns, key, time_col)


def tied_keys(records: DataFrame, key: str = "Id", time_col: str = "received_at") -> DataFrame:
    """Keys in conflict with their latest time; no other column is carried along."""
    return latest_versions(records, key, time_col, []).where("conflict").select(F.col(key), F.col("hi._t").alias(time_col))


def conflicting_rows(records: DataFrame, tied: DataFrame, key: str = "Id", time_col: str = "received_at") -> DataFrame:
    """The distinct rows at the latest time of every key of ``tied`` (see :func:`tied_keys`)."""
    return records.join(tied, [key, time_col], "left_semi").dropDuplicates().select(*records.columns)


def sale_conflicts(records: DataFrame, key: str = "Id", time_col: str = "received_at") -> DataFrame:
    """Tied latest versions that keep a sale out of the current table."""
    return conflicting_rows(records, tied_keys(records, key, time_col), key, time_col)


def repeated_rows(records: DataFrame, key: str = "Id") -> DataFrame:
    """Repetition in a feed: exact repeats and keys sent in several versions.

    The first aggregate groups by key and 96 bits of hashes of the row (spreading the
    versions of a hot key over many tasks), so only a few bytes per row are moved; the
    second counts versions per key with a map-side partial step.
    """
    told = records.select(key, *_row_hashes(records, [c for c in records.columns if c != key]))
    distinct = told.groupBy(key, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(key).cast("bigint").alias("n_ids"),
        F.count_if(F.col("_versions") >= 2).cast("bigint").alias("n_multi_version_ids"),
    ).select(
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated_rows"),
        "n_ids",
        "n_multi_version_ids",
    )


def key_check(records: DataFrame, key: str = "Id") -> DataFrame:
    """Is the key present and unique?  One row of counts and a verdict."""
    per_key = records.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count(key).cast("bigint").alias("n_distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("n_repeated_keys"),
    ).withColumn("passed", (F.col("n_null_keys") == 0) & (F.col("n_repeated_keys") == 0))


def sale_corrections_log(
    records: DataFrame, key: str = "Id", time_col: str = "received_at", price_col: str = "SalePrice"
) -> DataFrame:
    """Sales received in several distinct versions, with first and last price.

    A first or last price is null when that price is null or when two distinct
    rows share that time.  ``price_changed`` counts a null price as one value.
    Rows are told apart by 96 bits of hashes, so that only a few bytes of each are moved.
    """
    others = [c for c in records.columns if c not in (key, time_col, price_col)]
    distinct = records.select(key, time_col, price_col, *_row_hashes(records, others)).dropDuplicates()
    per_time = distinct.groupBy(key, time_col).agg(
        F.count(F.lit(1)).alias("_k"),
        F.min(price_col).alias("_pmin"),
        F.max(price_col).alias("_pmax"),
        F.count(price_col).alias("_nn"),
    )
    at_time = F.struct(F.col(time_col).alias("t"), F.col("_k").alias("k"), F.col("_pmin").alias("p"))
    per_key = per_time.groupBy(key).agg(
        F.sum("_k").alias("n_versions"),
        F.min(at_time).alias("_first"),
        F.max(at_time).alias("_last"),
        F.min("_pmin").alias("_lo"),
        F.max("_pmax").alias("_hi"),
        F.sum("_nn").alias("_nonnull"),
    )
    price_type = records.schema[price_col].dataType
    return per_key.where(F.col("n_versions") >= 2).select(
        key,
        F.col("n_versions").cast("bigint"),
        F.col("_first.t").alias("first_received_at"),
        F.col("_last.t").alias("last_received_at"),
        F.when(F.col("_first.k") == 1, F.col("_first.p")).cast(price_type).alias("first_price"),
        F.when(F.col("_last.k") == 1, F.col("_last.p")).cast(price_type).alias("last_price"),
        (
            ((F.col("_nonnull") > 0) & (F.col("_nonnull") < F.col("n_versions")))
            | (F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)))
        ).alias("price_changed"),
    )


def usable_target(target: str) -> Column:
    """A target value that can be fitted and scored: present and finite."""
    return is_finite(target)


def priced_sales(current: DataFrame, target: str = "SalePrice") -> DataFrame:
    """Current sales whose target can be used."""
    return current.where(usable_target(target))


def target_quarantine(current: DataFrame, key: str = "Id", target: str = "SalePrice", time_col: str = "received_at") -> DataFrame:
    """Current sales set aside because their target is missing or not finite."""
    reason = F.when(F.col(target).isNull(), F.lit("missing_target")).otherwise(F.lit("invalid_target"))
    return current.where(~usable_target(target)).select(key, reason.alias("reason"), time_col)


def arrival_lag_profile(
    records: DataFrame, time_col: str = "received_at", year_col: str = "YrSold", month_col: str = "MoSold"
) -> DataFrame:
    """How late records arrive: rows per whole-month lag between the sale month and the receipt month.

    The profile sizes the lateness a streaming upsert must accept.  The grouped
    count is small (one row per lag), so the shares are taken over it.
    """
    t = F.col(f"`{time_col}`")
    lag = (F.year(t) * 12 + F.month(t)) - (F.col(year_col) * 12 + F.col(month_col))
    counts = records.groupBy(lag.cast("bigint").alias("lag_months")).agg(F.count(F.lit(1)).alias("n_records"))
    everything = Window.partitionBy()
    return counts.select(
        "lag_months",
        F.col("n_records").cast("bigint"),
        (F.col("n_records") / F.sum("n_records").over(everything)).alias("share"),
    )


def price_changes_by_group(log: DataFrame, current: DataFrame, key: str = "Id", group: str = "Neighborhood") -> DataFrame:
    """Per group value of the current sales: sales sent in several versions and how their price moved.

    ``log`` is :func:`sale_corrections_log`.  Changes compare the last price
    with the first where both are known; relative changes need a positive first price.
    """
    joined = log.join(current.select(key, group), key)
    both = F.col("first_price").isNotNull() & F.col("last_price").isNotNull()
    change = F.when(both, (F.col("last_price") - F.col("first_price")).cast("double"))
    relative = F.when(both & (F.col("first_price") > 0), change / F.col("first_price"))
    return joined.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_multi_version"),
        F.count_if("price_changed").cast("bigint").alias("n_price_changed"),
        F.count(change).cast("bigint").alias("n_both_priced"),
        F.avg(change).alias("mean_change"),
        F.avg(relative).alias("mean_relative_change"),
    )
