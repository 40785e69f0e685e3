"""Approximate profiles stay within their stated error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from tabreg.operators import profile as pr
from tabreg.sources.tables import sale_records


@pytest.fixture(scope="module")
def records(spark, data_root):
    return sale_records(spark, f"{data_root}/sf0.01")


def test_distinct_estimates_within_five_percent(records):
    exact = {r["column"]: (r["n_distinct"], r["n_null"]) for r in pr.category_cardinality(records).collect()}
    approx = {r["column"]: (r["n_distinct_approx"], r["n_null"]) for r in pr.approx_category_cardinality(records).collect()}
    assert set(exact) == set(approx)
    for c, (n, nulls) in exact.items():
        assert abs(approx[c][0] - n) <= 0.05 * n and approx[c][1] == nulls


@pytest.mark.parametrize("tracked", [10_000, 96])
def test_frequent_value_counts_within_bound(spark, records, tracked):
    cols = ["Neighborhood", "HouseStyle"]
    exact = {}
    for r in pr.top_values(records, cols, 10_000).collect():
        exact.setdefault(r["column"], {})[r["value"]] = r["n"]
    # Many small partitions make the sketches drop values when few are tracked.
    got = pr.approx_top_values(records.repartition(16), cols, 5, tracked).collect()
    for c in cols:
        n = records.where(F.col(c).isNotNull()).count()
        bound = 0.001 * n if tracked == 10_000 else 3.5 * n / 128
        rows = [r for r in got if r["column"] == c]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        for r in rows:
            assert abs(exact[c][r["value"]] - r["n_approx"]) <= bound
        kth = sorted(exact[c].values(), reverse=True)[4]
        reported = {r["value"] for r in rows}
        assert all(v in reported for v, cnt in exact[c].items() if cnt > kth + 2 * bound)
