"""Plan checks: no Python in the hot paths, pruned scans, no single-task window over row-level data."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tabreg.functions import quantiles as qt
from tabreg.operators import profile as pr
from tabreg.operators.prepare import fit_preparation
from tabreg.operators.sales import current_sales, repeated_rows, sale_corrections_log
from tabreg.operators.split import train_test_split
from tabreg.session import small_table
from tabreg.sources.tables import sale_records
from tabreg.spec import SALES_SPEC


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def records(spark, data_root):
    return sale_records(spark, f"{data_root}/sf0.001")


def _no_python(plan):
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_current_sales_plan(records):
    plan = plan_of(current_sales(records))
    _no_python(plan)
    # Partial aggregation before the shuffle on the key.
    assert plan.count("SortAggregate") >= 2 and "Exchange" in plan


def test_reduction_carries_only_the_columns_asked_for(records):
    plan = plan_of(current_sales(records, keep=["Id", "SalePrice"]))
    shuffled = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert shuffled and all("LotArea" not in part for part in shuffled)
    aggregated = [line for line in plan.split("\n") if line.startswith("Functions") and "max(struct" in line]
    assert aggregated and all("Remarks, Remarks" not in line for line in aggregated)


def test_rows_are_narrow_before_they_are_sorted(records):
    plan = plan_of(current_sales(records, keep=["Id", "SalePrice"]))
    ordered = [part for part in plan.split("\n\n") if ") Sort\n" in part]
    assert ordered and all("LotArea" not in part for part in ordered)
    for df in (repeated_rows(records), sale_corrections_log(records)):
        moved = [part for part in plan_of(df).split("\n\n") if ") Exchange\n" in part]
        assert moved and all("LotArea" not in part for part in moved)


def test_preparation_does_not_shuffle_rows(records):
    model = fit_preparation(records.where(F.col("SalePrice").isNotNull()), SALES_SPEC)
    plan = plan_of(model.transform(records, ["Id"], on_unseen="keep"))
    _no_python(plan)
    # The dictionary is small and broadcast; the rows stay where they are.
    assert "Exchange" not in plan.replace("BroadcastExchange", "") and "SortMergeJoin" not in plan


def test_split_is_a_row_expression(records):
    ids = records.select("Id").dropDuplicates()
    plan = plan_of(train_test_split(ids, "Id"))
    _no_python(plan)
    assert "Window" not in plan


def test_profiles_prune_columns_and_limit_windows(records):
    plan = plan_of(pr.top_values(records, ["Neighborhood", "HouseStyle"], 5))
    _no_python(plan)
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<Neighborhood:string,HouseStyle:string>" in plan
    plan = plan_of(pr.histogram(records.select("GrLivArea"), ["GrLivArea"]))
    _no_python(plan)
    assert "ReadSchema: struct<GrLivArea:bigint>" in plan


def test_small_tables_are_part_of_the_plan(spark):
    table = small_table(spark, [(1, None, "a"), (2, 0.5, None)], "n int, x double, name string")
    assert [tuple(r) for r in table.collect()] == [(1, None, "a"), (2, 0.5, None)]
    assert small_table(spark, [], "n int, name string").count() == 0
    ranges, _ = qt._ranges(spark, [{"cid": 0, "cell": None, "lo": 1.0, "hi": 2.0}])
    assert "LocalTableScan" in plan_of(ranges) and "ExistingRDD" not in plan_of(ranges)
