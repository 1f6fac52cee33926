"""Demand forecast, page transitions, anonymous groups and the field inventory against reference SQL and small cases."""

import datetime as dt

import pytest

from compare import data_dir, duck
from lakeforge.operators.anonymity import published_groups
from lakeforge.plans import demand


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_is_about_as_good_as_last_years_mean(spark, scale):
    root = data_dir(scale)
    found = demand.demand_forecast(spark, root).where("actual is not null").toPandas()
    start = found["week_start"].min()
    means = duck(root).execute(
        "SELECT productCode, sum(quantityOrdered) / 52 AS mean FROM orderdetails JOIN retail_orders USING (orderNumber) "
        f"WHERE orderDate < DATE '{start}' AND orderDate >= DATE '{start}' - 364 GROUP BY 1"
    ).df()
    both = found.merge(means, "left", "productCode").fillna({"mean": 0})
    assert ((both["forecast"] - both["actual"]) ** 2).sum() <= 1.1 * ((both["mean"] - both["actual"]) ** 2).sum()


def _line(user: str, time: str, page: str) -> str:
    return f"{user},1.1.1.1,{time},1,Jun,6,2026,0,0,0,+0000,GET,{page},i,/{page},r,200"


def test_small_groups_are_merged_or_left_out(spark):
    rows = [("x", "p")] * 5 + [("x", "q")] * 4 + [("x", None)] + [("y", "p")] * 4 + [(None, None)] * 6
    people = spark.createDataFrame(rows, "land string, town string")
    got = {tuple(r) for r in published_groups(people, [["land", "town"], ["land"]], 5).collect()}
    assert got == {(1, "x", "p", 5), (2, "x", None, 5), (1, None, None, 6)}
