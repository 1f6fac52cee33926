"""Customer analyses: settled orders, cohorts, products bought together, and the mart's growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.operators.joins import salted_fanout_join
from lakeforge.operators.ranking import running_sum
from lakeforge.operators.retail import exact_sum, line_value
from lakeforge.sources.tables import read_table

MONEY = "decimal(38,2)"


def _order_values(spark: SparkSession, root: str) -> DataFrame:
    """Exact value of every order that has lines."""
    return read_table(spark, root, "orderdetails").groupBy("orderNumber").agg(exact_sum(line_value(), "value"))


def order_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Every order that isn't cancelled, with what its customer's payments settle of it, oldest order first.

    An order gets what the customer's money leaves after all earlier orders, at
    most its value. The need of earlier orders is a running total per day, so
    the orders of one very active customer are spread over many tasks.
    """
    orders = read_table(spark, root, "retail_orders").where(F.col("status") != "Cancelled").select("orderNumber", "customerNumber", "orderDate")
    valued = orders.join(_order_values(spark, root), "orderNumber", "left").withColumn("value", F.coalesce("value", F.lit(0)).cast(MONEY))
    valued = valued.withColumn("_need", F.greatest("value", F.lit(0)).cast(MONEY))
    ordered = running_sum(valued, ["customerNumber"], "orderDate", [F.col("orderNumber")], "_need", "_needed")
    paid = read_table(spark, root, "payments").groupBy("customerNumber").agg(exact_sum(F.col("amount"), "_paid"))
    left = F.coalesce("_paid", F.lit(0)) - (F.col("_needed") - F.col("_need"))
    settled = F.greatest(F.lit(0), F.least(F.col("_need"), left)).cast(MONEY)
    return (
        ordered.join(paid, "customerNumber", "left")
        .withColumn("settled", settled)
        .select("orderNumber", "customerNumber", "orderDate", "value", "settled", (F.col("value") - F.col("settled")).cast(MONEY).alias("open"))
    )


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of a customer's first order and later month: how many of them order again, and for how much."""
    orders = read_table(spark, root, "retail_orders").select("orderNumber", "customerNumber", F.trunc("orderDate", "month").alias("month"))
    months = (
        orders.join(_order_values(spark, root), "orderNumber", "left")
        .groupBy("customerNumber", "month")
        .agg(exact_sum(F.col("value"), "value"))
    )
    # A customer has one row per month here, so the window stays small.
    first = F.min("month").over(Window.partitionBy("customerNumber"))
    counted = months.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count("*").alias("customers"), exact_sum(F.col("value"), "value"))
    sizes = counted.where(F.col("month") == F.col("cohort")).select("cohort", F.col("customers").alias("cohort_size"))
    return counted.join(sizes, "cohort").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_after"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "value",
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every two products that share an order: orders with both, with each, and the lift over chance.

    A basket of n products gives n(n-1)/2 pairs. Baskets that make up a large
    part of all pairs are spread over tasks, and each task adds up its pairs
    before they travel.
    """
    baskets = read_table(spark, root, "orderdetails").select("orderNumber", "productCode").distinct()
    per_product = baskets.groupBy("productCode").agg(F.count("*").alias("n"))
    pairs = (
        salted_fanout_join(
            baskets.withColumnRenamed("productCode", "product_a"), baskets.withColumnRenamed("productCode", "product_b"), "orderNumber"
        )
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders"))
    )
    all_orders = baskets.select(F.count_distinct("orderNumber")).scalar().cast("double")
    return (
        pairs.join(per_product.select(F.col("productCode").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("productCode").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders", "orders_a", "orders_b",
            (F.col("orders") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def mart_growth_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run of the retail load: what it read up to its extract date, and the rows it appends to the mart.

    A customer's mart rows are payments times order lines. Each date's change
    of that product is summed over all customers, so one pass over the tables
    serves every run; the runs then meet one row per calendar day.
    """
    known = read_table(spark, root, "retail_customers").select("customerNumber")
    payments = read_table(spark, root, "payments").join(known, "customerNumber", "left_semi").groupBy("customerNumber", F.col("paymentDate").alias("day")).agg(F.count("*").alias("p"))
    products = read_table(spark, root, "products").select("productCode")
    lines_of = read_table(spark, root, "orderdetails").join(products, "productCode").groupBy("orderNumber").agg(F.count("*").alias("n"))
    lines = read_table(spark, root, "retail_orders").join(lines_of, "orderNumber").groupBy("customerNumber", F.col("orderDate").alias("day")).agg(F.sum("n").alias("n"))
    changes = (
        payments.withColumn("n", F.lit(0)).unionByName(lines.withColumn("p", F.lit(0)))
        .groupBy("customerNumber", "day").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    )
    so_far = Window.partitionBy("customerNumber").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_p, total_n = F.sum("p").over(so_far), F.sum("n").over(so_far)
    gained = total_p * total_n - (total_p - F.col("p")) * (total_n - F.col("n"))
    days = changes.select("day", "p", "n", gained.alias("pairs")).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("p", "n", "pairs")])

    # One row per day and per run: small enough for one ordered pass.
    runs = read_table(spark, root, "retail_load_runs").select("run_id", "extract_date")
    timeline = days.withColumn("run_id", F.lit(None).cast("bigint")).unionByName(runs.withColumnRenamed("extract_date", "day"), allowMissingColumns=True)
    until = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.coalesce(F.sum(c).over(until), F.lit(0)).cast("bigint").alias(name) for c, name in (("p", "payments"), ("n", "lines"), ("pairs", "appended_rows"))]
    read = timeline.select("run_id", F.col("day").alias("extract_date"), *totals).where("run_id is not null")
    return read.withColumn("mart_rows", F.sum("appended_rows").over(Window.orderBy("run_id")).cast("bigint"))


# Reference SQL for DuckDB over the same tables.

ORDER_SETTLEMENT_SQL = """
WITH v AS (SELECT orderNumber, sum(quantityOrdered * priceEach) AS value FROM orderdetails GROUP BY 1),
p AS (SELECT customerNumber, greatest(sum(amount), 0) AS paid FROM payments GROUP BY 1),
o AS (SELECT o.orderNumber, o.customerNumber, o.orderDate, coalesce(v.value, 0) AS value, greatest(coalesce(v.value, 0), 0) AS need
      FROM retail_orders o LEFT JOIN v USING (orderNumber) WHERE o.status <> 'Cancelled'),
r AS (SELECT *, coalesce(sum(need) OVER (PARTITION BY customerNumber ORDER BY orderDate, orderNumber
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM o),
s AS (SELECT r.*, greatest(0, least(need, coalesce(paid, 0) - before)) AS settled FROM r LEFT JOIN p USING (customerNumber))
SELECT orderNumber, customerNumber, orderDate, CAST(value AS DECIMAL(38,2)) AS value, CAST(settled AS DECIMAL(38,2)) AS settled,
       CAST(value - settled AS DECIMAL(38,2)) AS open
FROM s
"""

CUSTOMER_RETENTION_SQL = """
WITH v AS (SELECT orderNumber, sum(quantityOrdered * priceEach) AS value FROM orderdetails GROUP BY 1),
f AS (SELECT customerNumber, date_trunc('month', min(orderDate)) AS cohort FROM retail_orders GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, date_trunc('month', orderDate)) AS INTEGER) AS months_after,
       cohort_size, count(DISTINCT customerNumber) AS customers, count(DISTINCT customerNumber) / cohort_size AS retention,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS value
FROM retail_orders JOIN f USING (customerNumber) JOIN s USING (cohort) LEFT JOIN v USING (orderNumber)
GROUP BY cohort, cohort_size, date_diff('month', cohort, date_trunc('month', orderDate))
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT orderNumber, productCode FROM orderdetails),
n AS (SELECT productCode, count(*) AS n FROM b GROUP BY 1)
SELECT x.productCode AS product_a, y.productCode AS product_b, count(*) AS orders, na.n AS orders_a, nb.n AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT orderNumber) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM b x JOIN b y ON x.orderNumber = y.orderNumber AND x.productCode < y.productCode
JOIN n na ON na.productCode = x.productCode JOIN n nb ON nb.productCode = y.productCode
GROUP BY x.productCode, y.productCode, na.n, nb.n
"""

MART_GROWTH_PER_RUN_SQL = """
WITH cp AS (SELECT c.customerNumber, p.paymentDate FROM retail_customers c JOIN payments p ON c.customerNumber = p.customerNumber),
op AS (SELECT o.customerNumber, o.orderDate FROM retail_orders o JOIN orderdetails d ON o.orderNumber = d.orderNumber
       JOIN products p ON d.productCode = p.productCode),
a AS (SELECT run_id, customerNumber, count(*) AS n FROM retail_load_runs JOIN cp ON paymentDate <= extract_date GROUP BY 1, 2),
b AS (SELECT run_id, customerNumber, count(*) AS n FROM retail_load_runs JOIN op ON orderDate <= extract_date GROUP BY 1, 2),
g AS (SELECT run_id, extract_date,
        coalesce((SELECT sum(n) FROM a WHERE a.run_id = r.run_id), 0) AS payments,
        coalesce((SELECT sum(n) FROM b WHERE b.run_id = r.run_id), 0) AS lines,
        coalesce((SELECT sum(a.n * b.n) FROM a JOIN b USING (run_id, customerNumber) WHERE run_id = r.run_id), 0) AS appended_rows
      FROM retail_load_runs r)
SELECT run_id, extract_date, CAST(payments AS BIGINT) AS payments, CAST(lines AS BIGINT) AS lines, CAST(appended_rows AS BIGINT) AS appended_rows,
       CAST(sum(appended_rows) OVER (ORDER BY run_id) AS BIGINT) AS mart_rows
FROM g
"""
