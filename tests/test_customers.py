"""Customer analyses against reference SQL and small cases worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same, data_dir, duck
from lakeforge.plans import customers

CASES = [
    (customers.order_settlement, customers.ORDER_SETTLEMENT_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.mart_growth_per_run, customers.MART_GROWTH_PER_RUN_SQL),
]

# Made-up shop tables for the tests; an order's lines are (order, product, quantity).
SCHEMAS = {
    "retail_orders": "orderNumber long, customerNumber long, orderDate date, status string",
    "orderdetails": "orderNumber long, productCode string, quantityOrdered int, priceEach decimal(12,2)",
    "payments": "customerNumber long, checkNumber string, paymentDate date, amount decimal(12,2)",
}


def _tables(spark, scratch, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same(query(spark, root), duck(root), sql, query.__name__)


def test_settlement_by_hand(spark, scratch):
    day, cent = dt.date(2026, 1, 1), Decimal("0.01")
    orders = [(1, 7, day, "Shipped"), (2, 7, day, "Shipped"), (3, 7, dt.date(2025, 1, 1), "Cancelled"), (4, 7, dt.date(2025, 6, 1), "On Hold"),
              (5, 7, dt.date(2026, 2, 1), "Shipped"), (6, 8, day, "Shipped"), (7, 9, day, "Shipped"), (8, 7, dt.date(2025, 7, 1), "Shipped")]
    # Order 8 is a return; it needs nothing and frees nothing.
    lines = [(n, "a", q, cent) for n, q in ((1, 300), (2, 200), (3, 900), (4, 100), (6, 50), (7, 70), (8, -40))]
    paid = [(7, "x", day, Decimal("5.00")), (7, "refund", day, Decimal("-0.50")), (8, "y", day, Decimal("-1.00"))]
    found = customers.order_settlement(spark, _tables(spark, scratch, retail_orders=orders, orderdetails=lines, payments=paid)).collect()
    got = {r.orderNumber: (r.value, r.settled, r.open) for r in found}
    want = {4: ("1", "1", "0"), 1: ("3", "3", "0"), 2: ("2", "0.5", "1.5"), 5: ("0", "0", "0"), 6: ("0.5", "0", "0.5"), 7: ("0.7", "0", "0.7"), 8: ("-0.4", "0", "-0.4")}
    assert got == {n: tuple(map(Decimal, v)) for n, v in want.items()}


def test_one_very_active_customer_spreads_over_tasks(spark, scratch):
    orders = [(n, 1, dt.date(2026, 1, 1) + dt.timedelta(n % 50), "Shipped") for n in range(1000)]
    paid = [(1, "x", dt.date(2026, 1, 1), Decimal(500))]
    root = _tables(spark, scratch, retail_orders=orders, orderdetails=[(n, "a", 1, Decimal(1)) for n in range(1000)], payments=paid)
    found = customers.order_settlement(spark, root)
    assert sum(r.settled for r in found.collect()) == 500
    oldest = sorted((r.orderDate, r.orderNumber) for r in found.collect())[:500]
    assert {n for _, n in oldest} == {r.orderNumber for r in found.where("settled = 1").collect()}


def test_no_pair_of_a_large_basket_is_lost(spark, scratch):
    basket = [(1, f"p{i:03}", 1, Decimal(1)) for i in range(200)]
    root = _tables(spark, scratch, orderdetails=[*basket, (2, "p000", 1, Decimal(1)), (2, "p001", 5, Decimal(1)), (2, "p001", 5, Decimal(1)), (3, "p001", 1, Decimal(1))])
    found = {(r.product_a, r.product_b): r for r in customers.products_bought_together(spark, root).collect()}
    assert len(found) == 200 * 199 // 2
    pair = found["p000", "p001"]
    assert (pair.orders, pair.orders_a, pair.orders_b, pair.lift) == (2, 2, 3, 1.0)
