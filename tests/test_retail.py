"""Retail queries against their DuckDB reference SQL at sf0.01 and on the odd tables."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck, rows_of_spark
from lakeforge.plans import retail

CASES = [
    (retail.customer_payments, retail.CUSTOMER_PAYMENTS_SQL),
    (retail.order_products, retail.ORDER_PRODUCTS_SQL),
    (retail.retail_mart, retail.RETAIL_MART_SQL),
    (retail.retail_search_feed, retail.RETAIL_SEARCH_FEED_SQL),
    (retail.payment_export, retail.PAYMENT_EXPORT_SQL),
    (retail.mart_fanout_per_customer, retail.MART_FANOUT_PER_CUSTOMER_SQL),
    (retail.customer_order_summary, retail.CUSTOMER_ORDER_SUMMARY_SQL),
    (retail.customer_payment_summary, retail.CUSTOMER_PAYMENT_SUMMARY_SQL),
    (retail.customer_balance, retail.CUSTOMER_BALANCE_SQL),
    (retail.product_line_revenue, retail.PRODUCT_LINE_REVENUE_SQL),
    (retail.monthly_sales, retail.MONTHLY_SALES_SQL),
    (retail.top_products, retail.TOP_PRODUCTS_SQL),
    (retail.late_shipments, retail.LATE_SHIPMENTS_SQL),
    (retail.fulfilment_days, retail.FULFILMENT_DAYS_SQL),
    (retail.top_customers_per_country, retail.TOP_CUSTOMERS_PER_COUNTRY_SQL),
    (retail.running_payment_totals, retail.RUNNING_PAYMENT_TOTALS_SQL),
    (retail.product_line_sets, retail.PRODUCT_LINE_SETS_SQL),
    (retail.product_discounts, retail.PRODUCT_DISCOUNTS_SQL),
    (retail.distinct_products_per_customer, retail.DISTINCT_PRODUCTS_PER_CUSTOMER_SQL),
    (retail.orders_without_lines, retail.ORDERS_WITHOUT_LINES_SQL),
    (retail.orphan_references, retail.ORPHAN_REFERENCES_SQL),
    (retail.jdbc_partitioned_read, retail.JDBC_PARTITIONED_READ_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same(query(spark, root), duck(root), sql, query.__name__)


def test_preview_rows_are_real_distinct_rows(spark):
    root = data_dir("sf0.01")
    got = retail.preview_rows(spark, root).collect()
    assert len(got) == 20
    assert len({r.orderNumber for r in got}) == 20
    full = {tuple(r) for r in spark.read.parquet(f"{root}/retail_orders.parquet").collect()}
    assert all(tuple(r) in full for r in got)


def test_mart_row_count_matches_fanout(spark):
    root = data_dir("sf0.01")
    fan = retail.mart_fanout_per_customer(spark, root).agg({"mart_rows": "sum"}).first()[0]
    assert retail.retail_mart(spark, root).count() == fan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payment_quantiles_within_rank_bound(spark, scale):
    root = data_dir(scale)
    amounts = sorted(float(r.amount) for r in spark.read.parquet(f"{root}/payments.parquet").collect())
    n = len(amounts)
    got = retail.approx_payment_quantiles(spark, root).first()
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
        assert ranks, f"{value} is not an amount of the table"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


CUSTOMER_FEATURES_SQL = """
WITH o AS (
  SELECT o.customerNumber, count(*) AS orders, coalesce(sum(v.v), 0) AS ordered_value, max(o.orderDate) AS last_order
  FROM retail_orders o
  LEFT JOIN (SELECT orderNumber, sum(quantityOrdered * priceEach) AS v FROM orderdetails GROUP BY 1) v
    ON o.orderNumber = v.orderNumber
  GROUP BY 1),
p AS (SELECT customerNumber, count(*) AS payments, sum(amount) AS paid_value, max(paymentDate) AS last_payment
      FROM payments GROUP BY 1),
d AS (SELECT max(x) AS as_of FROM (SELECT orderDate AS x FROM retail_orders UNION ALL SELECT paymentDate FROM payments))
SELECT c.customerNumber,
       CAST(coalesce(d.as_of - greatest(o.last_order, p.last_payment), d.as_of - DATE '2000-01-01') AS DOUBLE),
       CAST(coalesce(o.orders, 0) AS DOUBLE), CAST(coalesce(p.payments, 0) AS DOUBLE),
       CAST(coalesce(o.ordered_value, 0) AS DOUBLE), CAST(coalesce(p.paid_value, 0) AS DOUBLE)
FROM retail_customers c LEFT JOIN o ON c.customerNumber = o.customerNumber
LEFT JOIN p ON c.customerNumber = p.customerNumber, d
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mart_does_not_depend_on_the_number_of_salts(spark, scale):
    from lakeforge.operators import retail as retail_ops

    root = data_dir(scale)
    cp, op = retail.customer_payments(spark, root), retail.order_products(spark, root)
    salted = retail_ops.retail_mart(cp, op, salt_buckets=7)
    assert rows_of_spark(salted) == rows_of_spark(retail.retail_mart(spark, root))


def test_salted_join_splits_a_hot_key(spark):
    from lakeforge.operators.joins import salted_fanout_join

    # One key holds most rows on both sides; two cold keys hold one row each.
    left = spark.createDataFrame([(1, i) for i in range(30)] + [(2, 0), (3, 0)], "k int, a int")
    right = spark.createDataFrame([(1, j) for j in range(40)] + [(2, 1), (4, 1)], "k int, b int")
    joined = salted_fanout_join(left, right, "k", salt_buckets=5, max_hot_keys=2)
    assert rows_of_spark(joined) == rows_of_spark(left.join(right, "k"))
    assert joined.count() == 30 * 40 + 1


def test_fanout_join_puts_the_pairs_of_a_wide_row_together(spark):
    from lakeforge.operators.joins import salted_fanout_join

    payments = spark.range(20).select(F.lit(1).alias("k"), F.col("id").alias("payment"))
    lines = spark.range(30).select(F.lit(1).alias("k"), F.col("id").alias("line"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = [row.line for row in salted_fanout_join(payments, lines, "k").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == 20 * 30
    assert sum(a != b for a, b in zip(found, found[1:])) == 29
