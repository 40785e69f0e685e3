"""A stored run in a session of its own, and models that know only the past."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

import tabreg
from tabreg.operators import evaluate as ev
from tabreg.operators.models import ForestParams
from tabreg.operators.sales import current_sales, priced_sales
from tabreg.plans import pipeline as pl
from tabreg.session import new_work_dir
from tabreg.sources.tables import new_listings, sale_records
from tabreg.spec import SALES_SPEC

SMALL = ForestParams(num_trees=8, max_depth=5)

# What a later session runs: it gets the stored run, the listings and a folder for the prices.
LATER = """
import sys
from pyspark.sql import SparkSession
from tabreg.plans.fitted import FittedRun
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
stored, listings, out = sys.argv[1:]
prices, unseen = FittedRun.load(spark, stored).price(spark.read.parquet(listings))
prices.write.parquet(out + "/prices")
unseen.write.parquet(out + "/unseen")
"""


@pytest.fixture(scope="module")
def run(spark, data_root):
    return pl.run_price_model(spark, sale_records(spark, f"{data_root}/sf0.001"), forest_params=SMALL)


def test_later_session_prices_from_the_folder_alone(spark, run, data_root):
    out = new_work_dir(spark, "stored_run_test")
    run.fitted.save(f"{out}/fitted")
    listings = f"{data_root}/sf0.001/new_listings.parquet"
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(tabreg.__file__))}
    subprocess.run([sys.executable, "-c", LATER, f"{out}/fitted", listings, out], check=True, env=env, timeout=300, capture_output=True)
    prices, unseen = run.fitted.price(new_listings(spark, f"{data_root}/sf0.001"))
    later = spark.read.parquet(f"{out}/prices")
    assert sorted(later.collect()) == sorted(prices.collect()) and later.count() > 0
    assert sorted(spark.read.parquet(f"{out}/unseen").collect()) == sorted(unseen.collect())
    scored, _ = pl.score_listings(run, new_listings(spark, f"{data_root}/sf0.001"))
    best = later.where(F.col("model") == run.winner).select("listing_id", "model", "predicted_price")
    assert sorted(best.collect()) == sorted(scored.collect())


def test_price_ranges_hold_nine_in_ten_test_sales(spark, run, data_root):
    tested = run.predictions.where(F.col("model") == run.winner)
    errors = np.array([r["error"] for r in ev.log_errors(tested).collect()])
    low, high = np.quantile(errors, [0.05, 0.95])
    ranges = pl.price_listing_ranges(run, new_listings(spark, f"{data_root}/sf0.001")).collect()
    for r in ranges[:100]:
        assert np.isclose(r["high_price"], max(0, (1 + r["predicted_price"]) * np.exp(high) - 1))
        assert np.isclose(r["low_price"], max(0, (1 + r["predicted_price"]) * np.exp(low) - 1))
        assert r["low_price"] <= r["high_price"]
    sales = ev.price_ranges(tested.withColumnRenamed("prediction", "predicted_price"), float(low), float(high), "Id")
    held = tested.join(sales, "Id").where("actual BETWEEN low_price - 1e-6 AND high_price + 1e-6").count()
    assert abs(held / tested.count() - 0.9) < 0.02


def test_later_sales_never_change_the_prices_of_a_year(spark, data_root):
    columns = [SALES_SPEC.key, *SALES_SPEC.features, SALES_SPEC.target, "YrSold"]
    priced = priced_sales(current_sales(sale_records(spark, f"{data_root}/sf0.001"), keep=columns)).where("YrSold < 2019")
    price = F.when(F.col("YrSold") >= 2017, F.lit(5) * F.col("SalePrice") + 1).otherwise(F.col("SalePrice"))
    changed = priced.withColumn("SalePrice", price).withColumn("HouseStyle", F.when(F.col("YrSold") == 2018, F.lit("New kind")).otherwise(F.col("HouseStyle")))
    folders, tables = [], []
    for sales in (priced, changed):
        folders.append(new_work_dir(spark, "backtest_test"))
        tables.append({r["test_year"]: r for r in pl.yearly_backtest(sales, folders[-1], forest_params=SMALL).collect()})
    read = [sorted(spark.read.parquet(f"{f}/2017/predictions").select("model", "Id", "prediction").collect()) for f in folders]
    assert read[0] == read[1] and read[0]
    counts = {r["YrSold"]: r["count"] for r in priced.groupBy("YrSold").count().collect()}
    before, after = tables
    assert set(before) == {2017, 2018} and before[2018]["n_train"] == counts[2016] + counts[2017]
    assert before[2018]["n_test"] + before[2018]["n_unseen"] == counts[2018] and before[2018]["forest_rmsle"] > 0
    assert (after[2018]["n_test"], after[2018]["n_unseen"], after[2018]["linear_rmsle"]) == (0, counts[2018], None)
