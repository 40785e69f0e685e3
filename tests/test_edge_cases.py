"""Small hand-built tables for the cases where Spark's obvious call computes something else."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.functions.numeric import round_half_even
from tabreg.functions.quantiles import interpolated_quantiles, order_statistics
from tabreg.operators import evaluate as ev
from tabreg.operators import profile as pr
from tabreg.operators import schema as sc
from tabreg.operators.models import fit_linear
from tabreg.operators.prepare import fit_preparation
from tabreg.operators import split
from tabreg.operators.split import held_out_rows, train_test_split
from tabreg.spec import  FeatureSpec


def _x(spark, values, dtype="long"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"Id long, x {dtype}")


def test_median_fill_interpolates_and_does_not_truncate(spark):
    df = _x(spark, [1, 2, 3, 10, None])
    spec = FeatureSpec(continuous=("x",), categorical=())
    model = fit_preparation(df, spec)
    assert model.medians["x"] == 2.5
    filled = sorted(r["x"] for r in model.fill(df).collect())
    assert filled == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_describe_quartiles_and_sample_deviation(spark):
    row = pr.describe_features(_x(spark, [1, 2, 3, 10, None]), ["x"]).first()
    assert (row["count"], row["mean"], row["std"]) == (4, 4.0, 4.08)
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 4.75)


def test_scale_after_fill(spark):
    df = _x(spark, [1, 2, 3, 10, None])
    model = fit_preparation(df, FeatureSpec(continuous=("x",), categorical=()))
    got = [r["s"] for r in df.select("Id", model.scaled("x").alias("s")).orderBy("Id").collect()]
    want = [-0.838849, -0.528164, -0.217479, 1.957315, -0.372822]
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(got, want))


def test_constant_column_scales_to_zero(spark):
    df = spark.range(100_003).select(F.col("id").alias("Id"), F.lit(0.1).alias("x")).repartition(4)
    model = fit_preparation(df, FeatureSpec(continuous=("x",), categorical=()))
    assert df.select(model.scaled("x").alias("s")).distinct().collect()[0]["s"] == 0.0


def _c(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "Id long, c string")


def test_mode_tie_takes_smallest_value(spark):
    model = fit_preparation(_c(spark, ["b", "b", "a", "a", None, None, None]), FeatureSpec(continuous=(), categorical=("c",)))
    assert model.modes["c"] == "a"


def test_no_mode_fills_unknown(spark):
    model = fit_preparation(_c(spark, [None, None]), FeatureSpec(continuous=(), categorical=("c",)))
    assert model.modes["c"] == "Unknown"
    assert [r["value"] for r in model.dictionary.collect()] == ["Unknown"]


def test_codes_follow_code_point_order(spark):
    df = _c(spark, ["b", "a", "B", "10", "9", "é"])
    model = fit_preparation(df, FeatureSpec(continuous=(), categorical=("c",)))
    coded = model.transform(df, ["Id"], on_unseen="error").orderBy("Id").collect()
    assert [r["c_encoded"] for r in coded] == [4, 3, 2, 0, 1, 5]


def test_split_size_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(1001).select(F.col("id").alias("Id"))
    a = train_test_split(df.repartition(7), "Id")
    b = train_test_split(df.repartition(3).orderBy(F.rand(1)), "Id")
    ta = {r["Id"] for r in a.where("is_test").collect()}
    tb = {r["Id"] for r in b.where("is_test").collect()}
    assert len(ta) == 201 and ta == tb
    assert a.where("not is_test").count() == 800


def test_cut_is_found_digit_by_digit(spark, monkeypatch):
    monkeypatch.setattr(split, "COLLECT_LIMIT", 1)
    monkeypatch.setattr(split, "DIGITS", 1)
    df = spark.range(300)
    ordered = sorted(tuple(r) for r in df.select(split.split_hash("id", 42), "id").collect())
    assert [split.split_cut(df, "id", k) for k in (1, 60, 300)] == [ordered[k - 1] for k in (1, 60, 300)]


def test_held_out_rows_is_exact():
    assert held_out_rows(15, 0.2) == 3
    assert held_out_rows(1001, 0.2) == 201
    assert held_out_rows(0, 0.2) == 0


def test_rounding_half_even_after_scaling(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,)], "x double")
    got = [r["r"] for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 0.55, 1.01]


def test_histogram_matches_numpy_bins(spark):
    values = [(i % 31) / 10 for i in range(1500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["n"] for r in pr.histogram(df, ["x"], 30).orderBy("bin").collect()]
    counts, _ = np.histogram([v for v in values if v is not None], 30)
    assert got == list(counts)


def test_constant_histogram_is_widened(spark):
    rows = pr.histogram(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"], 30).orderBy("bin").collect()
    assert rows[0]["lo_edge"] == 4.5 and math.isclose(rows[-1]["hi_edge"], 5.5)
    assert [r["bin"] for r in rows if r["n"]] == [15] and rows[15]["n"] == 2


def test_empty_histogram_spans_zero_to_one(spark):
    rows = pr.histogram(spark.createDataFrame([(None,)], "x double"), ["x"], 30).collect()
    assert len(rows) == 30 and sum(r["n"] for r in rows) == 0
    assert min(r["lo_edge"] for r in rows) == 0.0 and math.isclose(max(r["hi_edge"] for r in rows), 1.0)


def _preds(spark, rows):
    as_float = [("m", None if y is None else float(y), None if p is None else float(p)) for y, p in rows]
    return spark.createDataFrame(as_float, "model string, actual double, prediction double")


def test_rmsle_refuses_missing_target(spark):
    df = _preds(spark, [(100, 110), (None, 1)])
    with pytest.raises(Exception, match="missing, NaN or infinite"):
        ev.rmsle(df).collect()


def test_rmsle_refuses_empty_input(spark):
    df = _preds(spark, [])
    with pytest.raises(Exception, match="empty"):
        ev.rmsle(df, by=()).collect()


def test_count_ties_rank_by_value(spark):
    rows = pr.top_values(_c(spark, ["b", "a", "c", "c"]), ["c"], 2).orderBy("rank").collect()
    assert [r["value"] for r in rows] == ["c", "a"]


def test_collinear_features_still_predict_exactly(spark):
    df = spark.createDataFrame([(float(a), 2.0 * a, 3.0 * a + 1) for a in range(10)], "a double, b double, y double")
    fit = fit_linear(df, ["a", "b"], "y")
    got = [r["p"] for r in df.select(fit.prediction().alias("p")).collect()]
    assert all(math.isclose(g, 3.0 * a + 1, abs_tol=1e-6) for g, a in zip(got, range(10)))
    # Minimum-norm coefficients: 3 = b1 + 2 b2 with the least b1^2 + b2^2.
    assert math.isclose(fit.coefficients[0], 0.6, abs_tol=1e-9) and math.isclose(fit.coefficients[1], 1.2, abs_tol=1e-9)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 3))
    y = 2 + x @ np.array([1.5, -0.5, 3.0]) + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    fit = fit_linear(df, ["a", "b", "c"], "y")
    design = np.column_stack([np.ones(500), x])
    want = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose([fit.intercept, *fit.coefficients], want, atol=1e-9)


def _wide(spark, rows, cols):
    names = ", ".join(f"c{i} {t}" for i, t in enumerate(cols))
    return spark.createDataFrame(rows, names)


def test_validation_limits(spark):
    def passed(n_rows, n_cols, target=True):
        cols = ["long"] * n_cols
        df = spark.range(n_rows).select(*[F.col("id").alias(f"c{i}") for i in range(n_cols)])
        if target:
            df = df.withColumnRenamed("c0", "SalePrice")
        return all(r["passed"] for r in sc.validate_dataset(df).collect())

    assert not passed(1000, 11)
    assert not passed(1001, 10)
    assert not passed(1001, 11, target=False)
    assert passed(1001, 11)


def test_strict_validation_names_the_rule(spark):
    df = spark.range(10).select(F.col("id").alias("Id"), F.col("id").alias("SalePrice"))
    with pytest.raises(sc.ValidationError) as err:
        sc.validate_dataset(df, strict=True)
    assert err.value.rule == "min_rows"


def _sales_like(spark, drop=()):
    cols = [("Id", "long"), ("GrLivArea", "long"), ("TotalBsmtSF", "double"), ("LotArea", "long"), ("GarageArea", "double"),
            ("YrSold", "long"), ("Neighborhood", "string"), ("HouseStyle", "string"), ("BldgType", "string"),
            ("RoofStyle", "string"), ("SalePrice", "long")]
    keep = [(n, t) for n, t in cols if n not in drop]
    return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in keep))


def test_feature_preference_and_fallback(spark):
    chosen = sc.choose_features(_sales_like(spark, drop=("GrLivArea",)), FeatureSpec())
    assert chosen.continuous == ("TotalBsmtSF", "LotArea")
    chosen = sc.choose_features(_sales_like(spark, drop=("GrLivArea", "TotalBsmtSF", "LotArea")), FeatureSpec())
    assert chosen.continuous == ("GarageArea", "YrSold")
    assert chosen.categorical == ("Neighborhood", "HouseStyle")


def test_too_few_features_raises(spark):
    df = spark.createDataFrame([], "Id long, a string, SalePrice long")
    with pytest.raises(ValueError):
        sc.choose_features(df, FeatureSpec())


def test_order_statistics_narrow_past_a_bucket(spark):
    # A heavy value and a long tail force more than one narrowing pass.
    values = [0.0] * 5000 + [float(i) for i in range(1, 20001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = order_statistics(df, {"x": [0, 4999, 5000, 12345, 24999]}, buckets=16, collect_limit=50)
    ordered = sorted(values)
    assert [got[("x", r)] for r in (0, 4999, 5000, 12345, 24999)] == [ordered[r] for r in (0, 4999, 5000, 12345, 24999)]
    q = interpolated_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    assert np.allclose(q, np.quantile(values, [0.25, 0.5, 0.75]))


def test_many_order_statistics_bring_few_rows_to_the_driver(spark, monkeypatch):
    df = spark.range(40_000).select((F.col("id") * F.col("id")).cast("double").alias("x"))
    collected, collect = [], type(df).collect

    def counted(self):
        rows = collect(self)
        collected.append(len(rows))
        return rows

    monkeypatch.setattr(type(df), "collect", counted)
    ranks = [40_000 * i // 64 for i in range(64)]
    got = order_statistics(df, {"x": ranks}, buckets=256, collect_limit=1000)
    assert [got["x", r] for r in ranks] == [float(r * r) for r in ranks]
    assert max(collected) <= 1000


def test_current_sales_rules(spark):
    from tabreg.operators.sales import current_sales, sale_conflicts

    # Made-up feed: Id 1 corrected later, Id 2 tied at its latest time, Id 3 repeated exactly.
    rows = [
        (1, "2020-01-01 00:00:00", 100), (1, "2020-02-01 00:00:00", 120), (1, "2019-12-01 00:00:00", 90),
        (2, "2020-01-01 00:00:00", 200), (2, "2020-03-01 00:00:00", 210), (2, "2020-03-01 00:00:00", 220),
        (3, "2020-01-01 00:00:00", None), (3, "2020-01-01 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "Id long, t string, SalePrice long").select(
        "Id", F.to_timestamp_ntz("t").alias("received_at"), "SalePrice"
    )
    current = {r["Id"]: r["SalePrice"] for r in current_sales(df).collect()}
    assert current == {1: 120, 3: None}
    conflicts = sorted(r["SalePrice"] for r in sale_conflicts(df).collect())
    assert conflicts == [210, 220]
    assert sorted(current_sales(df.unionByName(df)).collect()) == sorted(current_sales(df).collect())


def test_dictionary_codes_follow_code_point_order(spark, monkeypatch):
    import tabreg.operators.prepare as prep

    values = [f"v{(i * 7919) % 997:04d}" for i in range(3000)] + [None, "é", "E", " e"]
    df = _c(spark, values).repartition(5)
    spec = FeatureSpec(continuous=(), categorical=("c",))
    expected = {v: i for i, v in enumerate(sorted({v for v in values if v is not None}))}
    for entries in (prep.ENTRIES_PER_TASK, 100):  # one task, then several with offsets
        monkeypatch.setattr(prep, "ENTRIES_PER_TASK", entries)
        model = fit_preparation(df, spec)
        assert {r["value"]: r["code"] for r in model.dictionary.collect()} == expected
    codes = {r["Id"]: r["c_encoded"] for r in model.transform(df, ["Id"]).collect()}
    assert codes == {r["Id"]: expected[r["c"] if r["c"] is not None else model.modes["c"]] for r in df.collect()}


def test_unseen_category_is_an_error_or_quarantined(spark):
    fit_rows = _c(spark, ["a", "b", "b"])
    new_rows = spark.createDataFrame([(10, "a"), (11, "z"), (12, None)], "Id long, c string")
    model = fit_preparation(fit_rows, FeatureSpec(continuous=(), categorical=("c",)))
    with pytest.raises(Exception, match="unseen category"):
        model.transform(new_rows, ["Id"], on_unseen="error").collect()
    prepared, unseen = model.transform(new_rows, ["Id"], on_unseen="quarantine")
    assert sorted(r["Id"] for r in prepared.collect()) == [10, 12]
    assert [r["Id"] for r in unseen.collect()] == [11]
    assert [(r["Id"], r["value"]) for r in model.unseen_categories(new_rows, "Id").collect()] == [(11, "z")]


def test_preparation_works_as_a_pipeline_stage(spark):
    from pyspark.ml import Pipeline

    from tabreg.operators.prepare import FeaturePreparation

    df = spark.createDataFrame([(1, 10.0, "a"), (2, None, "b"), (3, 30.0, None)], "Id long, x double, c string")
    spec = FeatureSpec(continuous=("x",), categorical=("c",))
    out = Pipeline(stages=[FeaturePreparation(spec)]).fit(df).transform(df)
    assert out.columns == ["Id", "x", "c", "x_scaled", "c_encoded"]
    rows = {r["Id"]: (r["x_scaled"], r["c_encoded"]) for r in out.collect()}
    assert rows[2][0] == 0.0 and rows[3][1] == 0


def test_grouped_medians(spark, monkeypatch):
    import tabreg.functions.quantiles as qn

    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 500, 3001)]
    rows += [("small", 1.0), ("small", 4.0), ("one", 7.0), ("none", None), (None, 2.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    want = {}
    for g in {r[0] for r in rows}:
        vals = [x for k, x in rows if k == g and x is not None]
        want[g] = float(np.median(vals)) if vals else None
    got = {r["g"]: r["median"] for r in qn.grouped_medians(df, "g", "x").collect()}
    assert got == {g: m for g, m in want.items() if m is not None}
    monkeypatch.setattr(qn, "PAIRS_PER_TASK", 50)
    ranged = {r["g"]: r["median"] for r in qn.grouped_medians(df, "g", "x").collect()}
    assert ranged == got


def test_table_shape(spark):
    row = sc.table_shape(spark.range(7).select("id", F.lit(1).alias("x"))).first()
    assert (row["n_rows"], row["n_cols"]) == (7, 2)


def test_awkward_column_names(spark):
    # Header names with a dot and a space, as exports sometimes have.
    df = spark.createDataFrame([(1, 2.0, "a"), (2, 4.0, "b"), (3, None, "b")], "Id long, `area.sq ft` double, `style name` string")
    spec = FeatureSpec(continuous=("area.sq ft",), categorical=("style name",))
    model = fit_preparation(df, spec)
    assert model.medians["area.sq ft"] == 3.0 and model.modes["style name"] == "b"
    row = pr.describe_features(df, ["area.sq ft"]).first()
    assert row["count"] == 2 and row["p50"] == 3.0
    assert sum(r["n"] for r in pr.histogram(df, ["area.sq ft"]).collect()) == 2


def test_tied_versions_that_differ_in_which_column_is_null(spark):
    from tabreg.operators.sales import current_sales, sale_conflicts

    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, "Gd", None, 5), (1, t, None, "Gd", 5), (2, t, None, "Gd", 7)]
    df = spark.createDataFrame(rows, "Id long, received_at timestamp_ntz, PoolQC string, Fence string, SalePrice long")
    assert [r["Id"] for r in current_sales(df).collect()] == [2]
    assert sale_conflicts(df).count() == 2
    # Columns that are not kept still tell versions apart.
    assert current_sales(df, keep=["Id", "SalePrice"]).collect() == [(2, 7)]


def test_rmsle_of_nothing_is_an_error_for_each_model_too(spark):
    with pytest.raises(Exception, match="empty"):
        ev.rmsle(spark.createDataFrame([], "model string, actual double, prediction double")).collect()


def test_forest_does_not_depend_on_the_number_of_cores(spark):
    from tabreg.operators.models import ForestParams, fit_forest, forest_predictions

    df = spark.range(500).select(F.col("id").alias("Id"), (F.col("id") % 17).cast("double").alias("x"), (F.col("id") % 17 * 3.0 + F.col("id") % 2).alias("y"))
    params = ForestParams(num_trees=5, max_depth=4, rows_per_partition=50)
    one, other = (fit_forest(df.repartition(n), ["x"], "y", "Id", params) for n in (1, 7))
    assert sorted(forest_predictions(one, df, ["x"]).collect()) == sorted(forest_predictions(other, df, ["x"]).collect())
