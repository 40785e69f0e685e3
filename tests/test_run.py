"""The whole run on the smallest tables: forest laws, scoring laws, result tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import evaluate as ev
from tabreg.operators.models import ForestParams, fit_forest, forest_predictions
from tabreg.plans import pipeline as pl
from tabreg.session import new_work_dir
from tabreg.sources.tables import new_listings, sale_records
from tabreg.spec import FOREST, LINEAR, SALES_SPEC


@pytest.fixture(scope="module")
def run(spark, data_root):
    return pl.run_price_model(spark, sale_records(spark, f"{data_root}/sf0.001"))


def test_forest_beats_the_line_here(run):
    # On these tables prices depend on the neighbourhood in a way a line through its code cannot follow.
    assert run.winner == FOREST and run.importances is not None


def test_split_size_and_predictions(run):
    n = run.priced.count()
    n_test = math.ceil(n / 5)
    assert run.prepared.n_test == n_test
    per_model = {r["model"]: r["n"] for r in run.scores.collect()}
    assert per_model == {LINEAR: n_test, FOREST: n_test}
    assert run.predictions.where(F.col("prediction") < 0).count() == 0


def test_forest_predictions_stay_in_training_range(run):
    lo, hi = run.train.agg(F.min(SALES_SPEC.target), F.max(SALES_SPEC.target)).first()
    preds = run.predictions.where(F.col("model") == FOREST).agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= preds[0] and preds[1] <= hi


def test_forest_importances(spark, run):
    imp = run.models[FOREST].featureImportances.toArray()
    assert (imp >= 0).all() and math.isclose(float(imp.sum()), 1.0, abs_tol=1e-9)
    table = ev.feature_importance(spark, run.models[FOREST], list(SALES_SPEC.matrix)).orderBy("rank").collect()
    assert [r["rank"] for r in table] == [1, 2, 3, 4]
    assert [r["importance"] for r in table] == sorted((r["importance"] for r in table), reverse=True)


def test_forest_is_reproducible(spark, run):
    params = ForestParams(num_trees=5, max_depth=4)
    a = fit_forest(run.train, SALES_SPEC.matrix, SALES_SPEC.target, SALES_SPEC.key, params)
    b = fit_forest(run.train.repartition(3).orderBy(F.rand(3)), SALES_SPEC.matrix, SALES_SPEC.target, SALES_SPEC.key, params)
    pa = sorted(forest_predictions(a, run.test, SALES_SPEC.matrix).select(SALES_SPEC.key, "prediction").collect())
    pb = sorted(forest_predictions(b, run.test, SALES_SPEC.matrix).select(SALES_SPEC.key, "prediction").collect())
    assert pa == pb


def test_linear_predictions_follow_the_coefficients(run):
    fit = run.models[LINEAR]
    test = run.test.orderBy(SALES_SPEC.key).collect()
    preds = {r[SALES_SPEC.key]: r["prediction"] for r in run.predictions.where(F.col("model") == LINEAR).collect()}
    for row in test[:50]:
        p = fit.intercept + sum(b * row[c] for c, b in zip(fit.features, fit.coefficients))
        assert math.isclose(preds[row[SALES_SPEC.key]], max(p, 0.0), rel_tol=1e-9)


def test_train_fit_scaling_law(spark, run):
    out = new_work_dir(spark, "train_fit_test")
    prepared, _ = pl.prepare_and_split(run.priced, out, SALES_SPEC, fit_on="train", on_unseen="quarantine")
    train = prepared.table.where(~F.col("is_test"))
    for c in SALES_SPEC.scaled:
        mean, sd = train.agg(F.avg(c), F.stddev_pop(c)).first()
        assert abs(mean) < 1e-9 and math.isclose(sd, 1.0, rel_tol=1e-9)


def test_listings_scored_or_quarantined(spark, run, data_root):
    listings = new_listings(spark, f"{data_root}/sf0.001")
    scored, quarantined = pl.score_listings(run, listings)
    s = {r["listing_id"] for r in scored.collect()}
    q = {r["listing_id"] for r in quarantined.collect()}
    assert not s & q and len(s | q) == listings.count()
    assert scored.where(F.col("predicted_price") < 0).count() == 0


def test_winner_price_gap_matches_brute_force(spark, run, data_root):
    listings = new_listings(spark, f"{data_root}/sf0.001")
    scored, _ = pl.score_listings(run, listings)
    got = {r["Neighborhood"]: r for r in ev.price_gap_by_group(scored, listings).collect()}
    prices = {r["listing_id"]: r["predicted_price"] for r in scored.collect()}
    groups: dict = {}
    for r in listings.select("listing_id", "Neighborhood", "AskingPrice").collect():
        if r["listing_id"] in prices:
            groups.setdefault(r["Neighborhood"], []).append((prices[r["listing_id"]], r["AskingPrice"]))
    assert set(got) == set(groups)
    for g, rows in groups.items():
        asked = [(p, a) for p, a in rows if a is not None]
        assert got[g]["n_listings"] == len(rows) and got[g]["n_with_asking"] == len(asked)
        if asked:
            gaps = [p - a for p, a in asked]
            assert math.isclose(got[g]["mean_gap"], sum(gaps) / len(gaps), rel_tol=1e-9, abs_tol=1e-6)
            assert math.isclose(got[g]["mean_abs_gap"], sum(map(abs, gaps)) / len(gaps), rel_tol=1e-9, abs_tol=1e-6)
        ratios = [p / a for p, a in asked if a > 0]
        if ratios:
            assert math.isclose(got[g]["mean_ratio"], sum(ratios) / len(ratios), rel_tol=1e-9)
        else:
            assert got[g]["mean_ratio"] is None


def test_quantile_sketch_stays_within_rank_error(spark, run):
    from tabreg.functions.quantiles import approx_quantiles

    values = np.array(sorted(r[0] for r in run.current.select("GrLivArea").collect()))
    n = len(values)
    got = approx_quantiles(run.current, ["GrLivArea"], [0.25, 0.5, 0.75])["GrLivArea"]
    for q, v in zip([0.25, 0.5, 0.75], got):
        lo = values[max(0, int(math.floor(q * (n - 1) - 0.001 * n)))]
        hi = values[min(n - 1, int(math.ceil(q * (n - 1) + 0.001 * n)))]
        assert lo <= v <= hi
