"""Retail lake transforms: source joins, the customer-order mart and its feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.strings import digits_to_long, full_name, payment_record
from lakeforge.operators.joins import salted_fanout_join

CUSTOMER_PAYMENT_COLUMNS = [
    "customerNumber", "customerName", "contactFirstName", "contactLastName", "phone",
    "addressLine1", "city", "state", "postalCode", "country", "salesRepEmployeeNumber",
    "creditLimit", "checkNumber", "paymentDate", "amount",
]

ORDER_PRODUCT_COLUMNS = [
    "customerNumber", "orderNumber", "orderDate", "shippedDate", "status", "comments",
    "quantityOrdered", "priceEach", "orderLineNumber", "productCode", "productName",
    "productLine", "productScale", "productVendor", "productDescription",
    "quantityInStock", "buyPrice", "MSRP",
]

# The mart's declared column names and types, in table order.
MART_SCHEMA = [
    ("customernumber", "string"), ("customername", "string"), ("contactfullname", "string"),
    ("addressLine1", "string"), ("city", "string"), ("state", "string"), ("country", "string"),
    ("phone", "bigint"), ("creditlimit", "float"), ("checknum", "string"), ("checkamt", "int"),
    ("ordernumber", "string"), ("shippeddate", "date"), ("status", "string"),
    ("comments", "string"), ("productcode", "string"), ("quantityordered", "int"),
    ("priceeach", "double"), ("orderlinenumber", "int"), ("productName", "string"),
    ("productLine", "string"), ("productScale", "string"), ("productVendor", "string"),
    ("productDescription", "string"), ("quantityInStock", "int"), ("buyPrice", "double"),
    ("MSRP", "double"), ("orderdate", "date"),
]

SEARCH_FEED_COLUMNS = ["customernumber", "customername", "city", "quantityInStock", "MSRP", "orderdate"]


def customer_payments(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment of a known customer; the customer name upper-cased."""
    c = customers.select(
        "customerNumber", F.upper("customerName").alias("customerName"), "contactFirstName",
        "contactLastName", "phone", "addressLine1", "city", "state", "postalCode", "country",
        "salesRepEmployeeNumber", "creditLimit",
    )
    p = payments.select("customerNumber", "checkNumber", "paymentDate", "amount")
    return c.join(p, "customerNumber", "inner").select(*CUSTOMER_PAYMENT_COLUMNS)


def order_products(orders: DataFrame, details: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line whose order and product both exist (18 columns)."""
    o = orders.select("orderNumber", "customerNumber", "orderDate", "shippedDate", "status", "comments")
    d = details.select("orderNumber", "productCode", "quantityOrdered", "priceEach", "orderLineNumber")
    p = products.select(
        "productCode", "productName", "productLine", "productScale", "productVendor",
        "productDescription", "quantityInStock", "buyPrice", "MSRP",
    )
    return o.join(d, "orderNumber", "inner").join(p, "productCode", "inner").select(*ORDER_PRODUCT_COLUMNS)


def retail_mart(cust_pay: DataFrame, order_prod: DataFrame, salt_buckets: int = 32) -> DataFrame:
    """Pair every payment with every order line of the same customer.

    p payments and n lines of a customer give p x n rows; customers lacking
    either side vanish.  Values are cast explicitly to the mart's declared
    types: the phone becomes a number only when it is all digits, money
    becomes floating point and the cheque amount is truncated toward zero.

    A very active customer's pairs are made in ``salt_buckets`` tasks (see
    ``salted_fanout_join``): its input may be small while its p x n output is
    huge, which skew handling by input size does not see.
    """
    cp = cust_pay.select(
        "customerNumber",
        F.col("customerName").alias("customername"),
        full_name("contactFirstName", "contactLastName").alias("contactfullname"),
        "addressLine1", "city", "state", "country",
        digits_to_long("phone").alias("phone"),
        F.col("creditLimit").cast("float").alias("creditlimit"),
        F.col("checkNumber").alias("checknum"),
        F.col("amount").try_cast("int").alias("checkamt"),
    )
    op = order_prod.select(
        "customerNumber",
        F.col("orderNumber").cast("string").alias("ordernumber"),
        F.col("shippedDate").alias("shippeddate"), "status", "comments",
        F.col("productCode").alias("productcode"),
        F.col("quantityOrdered").alias("quantityordered"),
        F.col("priceEach").cast("double").alias("priceeach"),
        F.col("orderLineNumber").alias("orderlinenumber"),
        "productName", "productLine", "productScale", "productVendor", "productDescription",
        "quantityInStock",
        F.col("buyPrice").cast("double").alias("buyPrice"),
        F.col("MSRP").cast("double").alias("MSRP"),
        F.col("orderDate").alias("orderdate"),
    )
    paired = salted_fanout_join(cp, op, "customerNumber", salt_buckets)
    joined = paired.withColumn("customernumber", F.col("customerNumber").cast("string"))
    return joined.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in MART_SCHEMA])


def search_feed(mart: DataFrame) -> DataFrame:
    """The six search-document fields of every mart row, duplicates kept."""
    return mart.select(*SEARCH_FEED_COLUMNS)


def payment_export(cust_pay: DataFrame) -> DataFrame:
    """One delimited record per payment, in a single ``payment_record`` column."""
    return cust_pay.select(
        payment_record("customerNumber", "checkNumber", "creditLimit", "amount", "paymentDate").alias(
            "payment_record"
        )
    )


def line_value(quantity: str = "quantityOrdered", price: str = "priceEach"):
    """Exact decimal value of an order line."""
    return F.col(quantity) * F.col(price)


def exact_sum(col, alias: str):
    """Exact decimal sum, zero when nothing is summed."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,2)").alias(alias)


def per_order_totals(details: DataFrame) -> DataFrame:
    """Lines, quantity and value of each order, aggregated before any join."""
    return details.groupBy("orderNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantityOrdered").cast("bigint").alias("quantity"),
        F.sum(line_value()).alias("value"),
    )
