"""The retail lake load: two source extracts, landed once, feed an export, the mart and a search index.

The extracts are joins that the source database computes. Each is read once,
in parallel ranges, and replaces the copy that the last run landed. Everything
else is built from the landed copies, so all outputs of a run agree and the
database is not asked again.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import retail as ops
from lakeforge.session import scratch_path
from lakeforge.sources.jdbc import JdbcConnection, jdbc_value_ranges
from lakeforge.sources.sinks import SearchIndex, count_written, csv_write, land_table, orc_table_create, table_append
from lakeforge.sources.tables import read_table

REPORT_SCHEMA = "table_name string, rows bigint, customers bigint"


@dataclass(frozen=True)
class SourceJoin:
    """A join inside the source database, and the base table and column whose ranges split its read."""

    query: str
    table: str
    column: str


def _columns(**names: list[str]) -> str:
    return ", ".join(f"{alias}.{name}" for alias, group in names.items() for name in group)


CUSTOMER_PAYMENTS = SourceJoin(
    f"SELECT {_columns(c=ops.CUSTOMER_PAYMENT_COLUMNS[:12], p=ops.CUSTOMER_PAYMENT_COLUMNS[12:])} "
    "FROM customers c JOIN payments p ON p.customerNumber = c.customerNumber",
    "customers",
    "city",
)
ORDER_PRODUCTS = SourceJoin(
    "SELECT o.customerNumber, "
    f"{_columns(o=ops.ORDER_PRODUCT_COLUMNS[1:6], d=ops.ORDER_PRODUCT_COLUMNS[6:9], p=ops.ORDER_PRODUCT_COLUMNS[9:])} "
    "FROM orders o JOIN orderdetails d ON d.orderNumber = o.orderNumber JOIN products p ON p.productCode = d.productCode",
    "orders",
    "orderDate",
)


@dataclass(frozen=True)
class RetailSources:
    """Where the two extracts come from: source databases, or a folder of parquet tables.

    Orders may live in a database of their own (``orders_conn``). A folder's
    tables are joined here; Spark splits their files itself.
    """

    conn: JdbcConnection | None = None
    orders_conn: JdbcConnection | None = None
    root: str | None = None
    num_ranges: int = 4

    def customer_payments(self, spark: SparkSession) -> DataFrame:
        if self.conn is None:
            return ops.customer_payments(read_table(spark, self.root, "retail_customers"), read_table(spark, self.root, "payments"))
        return self._read(spark, self.conn, CUSTOMER_PAYMENTS).withColumn("customerName", F.upper("customerName"))

    def order_products(self, spark: SparkSession) -> DataFrame:
        if self.conn is None:
            return ops.order_products(*[read_table(spark, self.root, name) for name in ("retail_orders", "orderdetails", "products")])
        return self._read(spark, self.orders_conn or self.conn, ORDER_PRODUCTS)

    def _read(self, spark: SparkSession, conn: JdbcConnection, join: SourceJoin) -> DataFrame:
        return jdbc_value_ranges(spark, conn, f"({join.query}) extract", join.column, self.num_ranges, cuts_from=join.table)


def retail_load_job(
    spark: SparkSession,
    sources: RetailSources,
    database: str,
    table: str,
    location: str,
    landing: str,
    export_path: str,
    feed_index: SearchIndex,
    run_id: int | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """Land both extracts, write the payment export, append the mart, index the search feed; report the run.

    The extracts land as the tables ``cust_payment`` and ``order_products`` of
    ``database``, in new folders under ``landing``; the export is overwritten;
    the mart and the index gain this run's rows (``run_id``, by default the
    start time in milliseconds, names the run's folder in an offline index).

    Returns one row per table: the rows that this run wrote, counted while
    writing, and the distinct customers they belong to.
    """
    run_id = int(time.time() * 1000) if run_id is None else run_id
    written = {}

    def counted(name: str, rows: DataFrame) -> DataFrame:
        rows, written[name] = count_written(rows)
        return rows

    cust_pay = land_table(counted("cust_payment", sources.customer_payments(spark)), database, "cust_payment", f"{landing}/cust_payment")
    order_prod = land_table(counted("order_products", sources.order_products(spark)), database, "order_products", f"{landing}/order_products")
    csv_write(counted("payment_export", ops.payment_export(cust_pay)), export_path, header=True)
    orc_table_create(spark, database, table, ops.MART_SCHEMA, location)
    mart = ops.retail_mart(cust_pay, order_prod, salt_buckets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table_append(counted("retail_mart", mart), f"`{database}`.`{table}`", ops.MART_SCHEMA)
        feed_index.write(counted("retail_search_feed", ops.search_feed(mart)), run_id)
    finally:
        mart.unpersist()
    customers = _customers(cust_pay, order_prod)
    rows = [(name, count(), customers[name]) for name, count in written.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _customers(cust_pay: DataFrame, order_prod: DataFrame) -> dict[str, int]:
    """Distinct customers of each built table; a customer is in the mart when both extracts hold it."""
    paying = cust_pay.groupBy("customerNumber").agg(F.lit(True).alias("pays"))
    ordering = order_prod.groupBy("customerNumber").agg(F.lit(True).alias("orders"))
    found = paying.join(ordering, "customerNumber", "full_outer").agg(
        F.count("pays").alias("pays"), F.count("orders").alias("orders"), F.count_if(F.col("pays") & F.col("orders")).alias("both")
    ).first()
    return {
        "cust_payment": found.pays, "order_products": found.orders, "payment_export": found.pays,
        "retail_mart": found.both, "retail_search_feed": found.both,
    }


def retail_lake_load(spark: SparkSession, root: str) -> DataFrame:
    """One whole load of the tables in ``root`` into a fresh folder and database, reported per table."""
    work = scratch_path(spark, "retail-load")
    database = os.path.basename(work).replace("-", "_")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{work}/database'")
    return retail_load_job(
        spark, RetailSources(root=root), database, "custordprodpay", f"{work}/mart", f"{work}/landing",
        f"{work}/export", SearchIndex("custvisit", path=f"{work}/index"),
    )


# Reference SQL for DuckDB over the same tables.

RETAIL_LAKE_LOAD_SQL = """
WITH cp AS (SELECT c.customerNumber, count(*) AS n FROM retail_customers c JOIN payments p ON c.customerNumber = p.customerNumber GROUP BY 1),
op AS (SELECT o.customerNumber, count(*) AS n FROM retail_orders o JOIN orderdetails d ON o.orderNumber = d.orderNumber
       JOIN products p ON d.productCode = p.productCode GROUP BY 1),
mart AS (SELECT cp.customerNumber, cp.n * op.n AS n FROM cp JOIN op ON cp.customerNumber = op.customerNumber),
t AS (SELECT 'cust_payment' AS table_name, n, customerNumber FROM cp UNION ALL SELECT 'payment_export', n, customerNumber FROM cp
      UNION ALL SELECT 'order_products', n, customerNumber FROM op
      UNION ALL SELECT 'retail_mart', n, customerNumber FROM mart UNION ALL SELECT 'retail_search_feed', n, customerNumber FROM mart)
SELECT names.table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(customerNumber) AS customers
FROM (VALUES ('cust_payment'), ('order_products'), ('payment_export'), ('retail_mart'), ('retail_search_feed')) names(table_name)
LEFT JOIN t USING (table_name) GROUP BY names.table_name
"""
