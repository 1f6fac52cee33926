"""Retail queries over the shop extracts in a folder of parquet tables.

Each public function takes ``(spark, root)`` where ``root`` holds
``retail_customers``, ``payments``, ``retail_orders``, ``orderdetails`` and
``products``.  Aggregations are computed per order or per customer before
any join, so the wide tables are shuffled once and only their keys travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import retail as ops
from lakeforge.operators.ranking import global_top_k, running_sum, top_k_per_group
from lakeforge.sources.jdbc import frame_key_bounds, key_range_predicates, read_in_ranges
from lakeforge.sources.tables import read_table, table_path


def _customers(spark, root):
    return read_table(spark, root, "retail_customers")


def _payments(spark, root):
    return read_table(spark, root, "payments")


def _orders(spark, root):
    return read_table(spark, root, "retail_orders")


def _details(spark, root):
    return read_table(spark, root, "orderdetails")


def _products(spark, root):
    return read_table(spark, root, "products")


def customer_payments(spark: SparkSession, root: str) -> DataFrame:
    """Customers joined to their payments, as the lake extract reads them."""
    return ops.customer_payments(_customers(spark, root), _payments(spark, root))


def order_products(spark: SparkSession, root: str) -> DataFrame:
    """Orders, order lines and products joined into 18 columns."""
    return ops.order_products(_orders(spark, root), _details(spark, root), _products(spark, root))


def retail_mart(spark: SparkSession, root: str) -> DataFrame:
    """The typed 28-column customer-order mart."""
    return ops.retail_mart(customer_payments(spark, root), order_products(spark, root))


def retail_search_feed(spark: SparkSession, root: str) -> DataFrame:
    """Six-field search documents, one per mart row, derived from the mart's join."""
    return ops.search_feed(retail_mart(spark, root))


def payment_export(spark: SparkSession, root: str) -> DataFrame:
    """One delimited record per payment of a known customer."""
    return ops.payment_export(customer_payments(spark, root))


def mart_fanout_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows each customer produces: payments x order lines.

    Both sides are counted per customer before joining, so this runs in two
    small aggregations even when the mart itself would explode.
    """
    pay = (
        customer_payments(spark, root)
        .groupBy("customerNumber")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    lines = order_products(spark, root).groupBy("customerNumber").agg(F.count(F.lit(1)).alias("lines"))
    return pay.join(lines, "customerNumber", "inner").select(
        "customerNumber", "payments", "lines", (F.col("payments") * F.col("lines")).alias("mart_rows")
    )


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer of the orders table: orders, lines, quantity, value, date range."""
    per_order = ops.per_order_totals(_details(spark, root))
    orders = _orders(spark, root).select("orderNumber", "customerNumber", "orderDate")
    return (
        orders.join(per_order, "orderNumber", "left")
        .groupBy("customerNumber")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
            ops.exact_sum(F.col("value"), "value"),
            F.min("orderDate").alias("first_order"),
            F.max("orderDate").alias("last_order"),
        )
    )


def customer_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per paying customer: payments, total, refunds and last payment date."""
    return _payments(spark, root).groupBy("customerNumber").agg(
        F.count(F.lit(1)).alias("payments"),
        ops.exact_sum(F.col("amount"), "total"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.max("paymentDate").alias("last_payment"),
    )


def customer_balance(spark: SparkSession, root: str) -> DataFrame:
    """Open balance per customer and whether it exceeds the credit limit."""
    per_order = _details(spark, root).groupBy("orderNumber").agg(F.sum(ops.line_value()).alias("v"))
    live_orders = _orders(spark, root).where(F.col("status") != "Cancelled").select(
        "orderNumber", "customerNumber"
    )
    ordered = (
        live_orders.join(per_order, "orderNumber", "inner")
        .groupBy("customerNumber")
        .agg(F.sum("v").alias("ordered_raw"))
    )
    paid = _payments(spark, root).groupBy("customerNumber").agg(F.sum("amount").alias("paid_raw"))
    cust = _customers(spark, root).select("customerNumber", "creditLimit")
    out = (
        cust.join(ordered, "customerNumber", "left")
        .join(paid, "customerNumber", "left")
        .select(
            "customerNumber",
            "creditLimit",
            F.coalesce("ordered_raw", F.lit(0)).cast("decimal(38,2)").alias("ordered"),
            F.coalesce("paid_raw", F.lit(0)).cast("decimal(38,2)").alias("paid"),
        )
    )
    out = out.withColumn("balance", (F.col("ordered") - F.col("paid")).cast("decimal(38,2)"))
    return out.withColumn(
        "over_limit",
        F.coalesce((F.col("creditLimit") > 0) & (F.col("balance") > F.col("creditLimit")), F.lit(False)),
    )


def product_line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct orders, quantity and revenue per product line."""
    lines = _details(spark, root).select("orderNumber", "productCode", "quantityOrdered", "priceEach")
    products = _products(spark, root).select("productCode", "productLine")
    return (
        lines.join(products, "productCode", "inner")
        .groupBy("productLine")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("orderNumber").alias("orders"),
            F.sum("quantityOrdered").cast("bigint").alias("quantity"),
            ops.exact_sum(ops.line_value(), "revenue"),
        )
    )


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per (month of order date, status)."""
    per_order = _details(spark, root).groupBy("orderNumber").agg(F.sum(ops.line_value()).alias("v"))
    orders = _orders(spark, root).select(
        "orderNumber", F.trunc("orderDate", "month").alias("month"), "status"
    )
    return (
        orders.join(per_order, "orderNumber", "left")
        .groupBy("month", "status")
        .agg(F.count(F.lit(1)).alias("orders"), ops.exact_sum(F.col("v"), "revenue"))
    )


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the greatest quantity ordered."""
    qty = _details(spark, root).groupBy("productCode").agg(
        F.sum("quantityOrdered").cast("bigint").alias("quantity")
    )
    top = global_top_k(qty, [F.col("quantity").desc(), F.col("productCode").asc()], k)
    names = _products(spark, root).select("productCode", "productName")
    return top.join(names, "productCode", "left").select("productCode", "productName", "quantity", "rank")


def late_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Orders shipped after their required date, with the days of delay."""
    return (
        _orders(spark, root)
        .where(F.col("shippedDate") > F.col("requiredDate"))
        .select(
            "orderNumber",
            "customerNumber",
            "status",
            F.datediff("shippedDate", "requiredDate").cast("int").alias("days_late"),
        )
    )


def fulfilment_days(spark: SparkSession, root: str) -> DataFrame:
    """Shipping lead time per order month."""
    shipped = _orders(spark, root).where(F.col("shippedDate").isNotNull())
    days = F.datediff("shippedDate", "orderDate")
    return shipped.groupBy(F.trunc("orderDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def top_customers_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` best-paying customers of each country.

    A country may hold a large share of all customers, so the ranking runs in
    two salted phases (see ``top_k_per_group``).
    """
    paid = _payments(spark, root).groupBy("customerNumber").agg(F.sum("amount").alias("paid_raw"))
    cust = _customers(spark, root).select("customerNumber", "customerName", "country")
    scored = cust.join(paid, "customerNumber", "inner").withColumn(
        "paid", F.col("paid_raw").cast("decimal(38,2)")
    )
    ranked = top_k_per_group(
        scored,
        ["country"],
        [F.col("paid").desc(), F.col("customerNumber").asc()],
        k,
        salt_cols=["customerNumber"],
    )
    return ranked.select(
        "country", F.col("rank").cast("int").alias("rank"), "customerNumber", "customerName", "paid"
    )


def running_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative amount paid by each customer, payment by payment.

    Payments are ordered by date then cheque number.  The sum is built per
    (customer, day) and offset by earlier days, so a very active customer is
    spread over many tasks (see ``running_sum``).
    """
    pay = _payments(spark, root).select("customerNumber", "checkNumber", "paymentDate", "amount")
    out = running_sum(
        pay, ["customerNumber"], "paymentDate", [F.col("checkNumber")], "amount", "running_total"
    )
    return out.withColumn("running_total", F.col("running_total").cast("decimal(38,2)"))


def product_line_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: product lines bought in 2025 and 2026 and their set algebra."""
    rows = order_products(spark, root).select(
        "customerNumber", "productLine", F.year("orderDate").alias("yr")
    )
    sets = rows.groupBy("customerNumber").agg(
        F.array_sort(F.collect_set(F.when(F.col("yr") == 2025, F.col("productLine")))).alias("lines_2025"),
        F.array_sort(F.collect_set(F.when(F.col("yr") == 2026, F.col("productLine")))).alias("lines_2026"),
    )
    a, b = F.col("lines_2025"), F.col("lines_2026")
    return sets.select(
        "customerNumber",
        "lines_2025",
        "lines_2026",
        F.array_sort(F.array_union(a, b)).alias("either_year"),
        F.array_sort(F.array_except(a, b)).alias("only_2025"),
        F.array_sort(F.array_intersect(a, b)).alias("both_years"),
        F.size(F.array_union(a, b)).cast("int").alias("set_size"),
    )


def product_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered product: lines, average discount off list price and list margin.

    The list price is constant per product, so the mean of ``1 - price/MSRP``
    is ``1 - mean(price)/MSRP``: lines are reduced per product first and only
    one row per product meets the catalogue.
    """
    per_product = _details(spark, root).groupBy("productCode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(F.col("priceEach").cast("double")).alias("avg_price"),
    )
    products = _products(spark, root).select("productCode", "MSRP", "buyPrice")
    msrp = F.col("MSRP").cast("double")
    return per_product.join(products, "productCode", "inner").select(
        "productCode",
        "lines",
        F.when(msrp != 0, F.lit(1.0) - F.col("avg_price") / msrp).alias("avg_discount"),
        (F.col("MSRP") - F.col("buyPrice")).cast("decimal(13,2)").alias("margin"),
    )


def distinct_products_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products and orders bought by each customer with lines."""
    lines = _details(spark, root).select("orderNumber", "productCode")
    orders = _orders(spark, root).select("orderNumber", "customerNumber")
    return (
        orders.join(lines, "orderNumber", "inner")
        .groupBy("customerNumber")
        .agg(
            F.count_distinct("productCode").alias("distinct_products"),
            F.count_distinct("orderNumber").alias("orders"),
        )
    )


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders that have no order lines."""
    lines = _details(spark, root).select("orderNumber")
    return (
        _orders(spark, root)
        .join(lines, "orderNumber", "left_anti")
        .select("orderNumber", "customerNumber", "orderDate", "status")
    )


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Every source row whose customer, order or product reference does not resolve."""
    customers = _customers(spark, root).select("customerNumber")
    orders = _orders(spark, root)
    details = _details(spark, root)
    products = _products(spark, root).select("productCode")

    def shape(df, table, column, row_key):
        return df.select(
            F.lit(table).alias("source_table"),
            F.lit(column).alias("ref_column"),
            F.col(column).cast("string").alias("ref_value"),
            row_key.alias("row_key"),
        )

    pay = shape(
        _payments(spark, root).join(customers, "customerNumber", "left_anti"),
        "payments", "customerNumber",
        F.concat_ws("~", F.col("customerNumber").cast("string"), F.col("checkNumber")),
    )
    ords = shape(
        orders.join(customers, "customerNumber", "left_anti"),
        "retail_orders", "customerNumber", F.col("orderNumber").cast("string"),
    )
    line_key = F.concat_ws("~", F.col("orderNumber").cast("string"), F.col("productCode"))
    lines_no_order = shape(
        details.join(orders.select("orderNumber"), "orderNumber", "left_anti"),
        "orderdetails", "orderNumber", line_key,
    )
    lines_no_product = shape(
        details.join(products, "productCode", "left_anti"), "orderdetails", "productCode", line_key
    )
    return pay.unionByName(ords).unionByName(lines_no_order).unionByName(lines_no_product)


def approx_payment_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment amounts.

    ``percentile_approx`` keeps a fixed-size quantile summary per task; the
    returned values are amounts that occur in the table, with a rank error of
    at most ``1 / accuracy`` of the row count.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return _payments(spark, root).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def preview_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A small unordered preview: ``n`` actual rows of the orders table."""
    return _orders(spark, root).limit(n)


def jdbc_partitioned_read(spark: SparkSession, root: str, num_ranges: int = 4) -> DataFrame:
    """Read the customer table in parallel key ranges and land it unchanged.

    The parquet table stands in for the database table: bounds come from the
    table's own min and max, and each range predicate (the first one also
    covering null keys) is its own filtered scan, exactly as the JDBC reader
    issues one query per predicate.
    """
    path = table_path(root, "retail_customers")
    lo, hi = frame_key_bounds(spark.read.parquet(path), "customerNumber")
    preds = key_range_predicates("`customerNumber`", lo, hi, num_ranges)
    return read_in_ranges(lambda p: spark.read.parquet(path).where(p), preds)


# Reference SQL for DuckDB over the same tables, one statement per query.

CUSTOMER_PAYMENTS_SQL = """
SELECT c.customerNumber, upper(c.customerName) AS customerName, c.contactFirstName,
       c.contactLastName, c.phone, c.addressLine1, c.city, c.state, c.postalCode, c.country,
       c.salesRepEmployeeNumber, c.creditLimit, p.checkNumber, p.paymentDate, p.amount
FROM retail_customers c JOIN payments p ON c.customerNumber = p.customerNumber
"""

ORDER_PRODUCTS_SQL = """
SELECT o.customerNumber, o.orderNumber, o.orderDate, o.shippedDate, o.status, o.comments,
       d.quantityOrdered, d.priceEach, d.orderLineNumber, d.productCode, p.productName,
       p.productLine, p.productScale, p.productVendor, p.productDescription,
       p.quantityInStock, p.buyPrice, p.MSRP
FROM retail_orders o JOIN orderdetails d ON o.orderNumber = d.orderNumber
JOIN products p ON d.productCode = p.productCode
"""

RETAIL_MART_SQL = f"""
WITH cp AS ({CUSTOMER_PAYMENTS_SQL}), op AS ({ORDER_PRODUCTS_SQL})
SELECT CAST(cp.customerNumber AS VARCHAR) AS customernumber, cp.customerName AS customername,
       cp.contactFirstName || ' ' || cp.contactLastName AS contactfullname,
       cp.addressLine1, cp.city, cp.state, cp.country,
       CASE WHEN regexp_full_match(cp.phone, '[0-9]+') THEN TRY_CAST(cp.phone AS BIGINT) END AS phone,
       CAST(cp.creditLimit AS FLOAT) AS creditlimit, cp.checkNumber AS checknum,
       CAST(trunc(cp.amount) AS INTEGER) AS checkamt,
       CAST(op.orderNumber AS VARCHAR) AS ordernumber, op.shippedDate AS shippeddate, op.status,
       op.comments, op.productCode AS productcode, op.quantityOrdered AS quantityordered,
       CAST(op.priceEach AS DOUBLE) AS priceeach, op.orderLineNumber AS orderlinenumber,
       op.productName, op.productLine, op.productScale, op.productVendor, op.productDescription,
       op.quantityInStock, CAST(op.buyPrice AS DOUBLE) AS buyPrice, CAST(op.MSRP AS DOUBLE) AS MSRP,
       op.orderDate AS orderdate
FROM cp JOIN op ON cp.customerNumber = op.customerNumber
"""

RETAIL_SEARCH_FEED_SQL = f"""
SELECT customernumber, customername, city, quantityInStock, MSRP, orderdate FROM ({RETAIL_MART_SQL})
"""

PAYMENT_EXPORT_SQL = """
SELECT CAST(c.customerNumber AS VARCHAR) || '~' || p.checkNumber || '~' || CAST(c.creditLimit AS VARCHAR)
       || '$' || CAST(p.amount AS VARCHAR) || '~' || strftime(p.paymentDate, '%Y-%m-%d') AS payment_record
FROM retail_customers c JOIN payments p ON c.customerNumber = p.customerNumber
"""

MART_FANOUT_PER_CUSTOMER_SQL = f"""
WITH p AS (SELECT customerNumber, count(*) AS payments FROM ({CUSTOMER_PAYMENTS_SQL}) GROUP BY 1),
     l AS (SELECT customerNumber, count(*) AS lines FROM ({ORDER_PRODUCTS_SQL}) GROUP BY 1)
SELECT p.customerNumber, p.payments, l.lines, p.payments * l.lines AS mart_rows
FROM p JOIN l ON p.customerNumber = l.customerNumber
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
SELECT o.customerNumber, count(DISTINCT o.orderNumber) AS orders, count(d.orderNumber) AS lines,
       CAST(coalesce(sum(d.quantityOrdered), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(d.quantityOrdered * d.priceEach), 0) AS DECIMAL(38,2)) AS value,
       min(o.orderDate) AS first_order, max(o.orderDate) AS last_order
FROM retail_orders o LEFT JOIN orderdetails d ON o.orderNumber = d.orderNumber
GROUP BY o.customerNumber
"""

CUSTOMER_PAYMENT_SUMMARY_SQL = """
SELECT customerNumber, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
       count(*) FILTER (WHERE amount < 0) AS refunds, max(paymentDate) AS last_payment
FROM payments GROUP BY customerNumber
"""

CUSTOMER_BALANCE_SQL = """
WITH o AS (
  SELECT o.customerNumber, sum(d.quantityOrdered * d.priceEach) AS v
  FROM retail_orders o JOIN orderdetails d ON o.orderNumber = d.orderNumber
  WHERE o.status <> 'Cancelled' GROUP BY 1),
p AS (SELECT customerNumber, sum(amount) AS v FROM payments GROUP BY 1),
b AS (
  SELECT c.customerNumber, c.creditLimit,
         CAST(coalesce(o.v, 0) AS DECIMAL(38,2)) AS ordered,
         CAST(coalesce(p.v, 0) AS DECIMAL(38,2)) AS paid
  FROM retail_customers c LEFT JOIN o ON c.customerNumber = o.customerNumber
  LEFT JOIN p ON c.customerNumber = p.customerNumber)
SELECT customerNumber, creditLimit, ordered, paid, CAST(ordered - paid AS DECIMAL(38,2)) AS balance,
       coalesce(creditLimit > 0 AND ordered - paid > creditLimit, false) AS over_limit
FROM b
"""

PRODUCT_LINE_REVENUE_SQL = """
SELECT p.productLine, count(*) AS lines, count(DISTINCT d.orderNumber) AS orders,
       CAST(sum(d.quantityOrdered) AS BIGINT) AS quantity,
       CAST(sum(d.quantityOrdered * d.priceEach) AS DECIMAL(38,2)) AS revenue
FROM orderdetails d JOIN products p ON d.productCode = p.productCode
GROUP BY p.productLine
"""

MONTHLY_SALES_SQL = """
WITH v AS (SELECT orderNumber, sum(quantityOrdered * priceEach) AS v FROM orderdetails GROUP BY 1)
SELECT CAST(date_trunc('month', o.orderDate) AS DATE) AS month, o.status, count(*) AS orders,
       CAST(coalesce(sum(v.v), 0) AS DECIMAL(38,2)) AS revenue
FROM retail_orders o LEFT JOIN v ON o.orderNumber = v.orderNumber
GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = """
WITH q AS (SELECT productCode, CAST(sum(quantityOrdered) AS BIGINT) AS quantity FROM orderdetails GROUP BY 1),
r AS (SELECT productCode, quantity,
             CAST(row_number() OVER (ORDER BY quantity DESC, productCode ASC) AS INTEGER) AS rank FROM q)
SELECT r.productCode, p.productName, r.quantity, r.rank
FROM r LEFT JOIN products p ON r.productCode = p.productCode WHERE r.rank <= 10
"""

LATE_SHIPMENTS_SQL = """
SELECT orderNumber, customerNumber, status, CAST(shippedDate - requiredDate AS INTEGER) AS days_late
FROM retail_orders WHERE shippedDate > requiredDate
"""

FULFILMENT_DAYS_SQL = """
SELECT CAST(date_trunc('month', orderDate) AS DATE) AS month, count(*) AS shipped,
       avg(shippedDate - orderDate) AS avg_days, CAST(max(shippedDate - orderDate) AS INTEGER) AS max_days
FROM retail_orders WHERE shippedDate IS NOT NULL GROUP BY 1
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = """
WITH p AS (SELECT customerNumber, sum(amount) AS paid FROM payments GROUP BY 1),
r AS (SELECT c.country, c.customerNumber, c.customerName, CAST(p.paid AS DECIMAL(38,2)) AS paid,
             row_number() OVER (PARTITION BY c.country ORDER BY p.paid DESC, c.customerNumber) AS rank
      FROM retail_customers c JOIN p ON c.customerNumber = p.customerNumber)
SELECT country, CAST(rank AS INTEGER) AS rank, customerNumber, customerName, paid FROM r WHERE rank <= 3
"""

RUNNING_PAYMENT_TOTALS_SQL = """
SELECT customerNumber, checkNumber, paymentDate, amount,
       CAST(sum(amount) OVER (PARTITION BY customerNumber ORDER BY paymentDate, checkNumber
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS running_total
FROM payments
"""

PRODUCT_LINE_SETS_SQL = f"""
WITH r AS (SELECT customerNumber, productLine, year(orderDate) AS yr FROM ({ORDER_PRODUCTS_SQL})),
s AS (
  SELECT customerNumber,
         list_sort(coalesce(list(DISTINCT productLine) FILTER (WHERE yr = 2025), [])) AS a,
         list_sort(coalesce(list(DISTINCT productLine) FILTER (WHERE yr = 2026), [])) AS b
  FROM r GROUP BY 1)
SELECT customerNumber, a AS lines_2025, b AS lines_2026,
       list_sort(list_distinct(list_concat(a, b))) AS either_year,
       list_sort(list_filter(a, lambda x: NOT list_contains(b, x))) AS only_2025,
       list_sort(list_filter(a, lambda x: list_contains(b, x))) AS both_years,
       CAST(len(list_distinct(list_concat(a, b))) AS INTEGER) AS set_size
FROM s
"""

PRODUCT_DISCOUNTS_SQL = """
SELECT p.productCode, count(*) AS lines,
       avg(CASE WHEN p.MSRP IS NULL OR p.MSRP = 0 THEN NULL
                ELSE 1 - CAST(d.priceEach AS DOUBLE) / CAST(p.MSRP AS DOUBLE) END) AS avg_discount,
       CAST(any_value(p.MSRP) - any_value(p.buyPrice) AS DECIMAL(13,2)) AS margin
FROM products p JOIN orderdetails d ON p.productCode = d.productCode
GROUP BY p.productCode
"""

DISTINCT_PRODUCTS_PER_CUSTOMER_SQL = """
SELECT o.customerNumber, count(DISTINCT d.productCode) AS distinct_products,
       count(DISTINCT o.orderNumber) AS orders
FROM retail_orders o JOIN orderdetails d ON o.orderNumber = d.orderNumber GROUP BY 1
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT orderNumber, customerNumber, orderDate, status FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM orderdetails d WHERE d.orderNumber = o.orderNumber)
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'payments' AS source_table, 'customerNumber' AS ref_column,
       CAST(customerNumber AS VARCHAR) AS ref_value, CAST(customerNumber AS VARCHAR) || '~' || checkNumber AS row_key
FROM payments p WHERE NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.customerNumber = p.customerNumber)
UNION ALL
SELECT 'retail_orders', 'customerNumber', CAST(customerNumber AS VARCHAR), CAST(orderNumber AS VARCHAR)
FROM retail_orders o WHERE NOT EXISTS (SELECT 1 FROM retail_customers c WHERE c.customerNumber = o.customerNumber)
UNION ALL
SELECT 'orderdetails', 'orderNumber', CAST(orderNumber AS VARCHAR), CAST(orderNumber AS VARCHAR) || '~' || productCode
FROM orderdetails d WHERE NOT EXISTS (SELECT 1 FROM retail_orders o WHERE o.orderNumber = d.orderNumber)
UNION ALL
SELECT 'orderdetails', 'productCode', productCode, CAST(orderNumber AS VARCHAR) || '~' || productCode
FROM orderdetails d WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.productCode = d.productCode)
"""

JDBC_PARTITIONED_READ_SQL = "SELECT * FROM retail_customers"
