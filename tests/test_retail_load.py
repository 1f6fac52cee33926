"""The retail load: landed extracts, the tables built from them, and reads in ranges of a source database."""

import os

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck, rows_of_spark
from lakeforge.operators import retail as ops
from lakeforge.plans import retail, retail_load
from lakeforge.sources.jdbc import JdbcConnection
from lakeforge.sources.sinks import SearchIndex, count_written


def _load(spark, sources, scratch, database):
    index = SearchIndex("custvisit", path=os.path.join(scratch, "index"))
    return retail_load.retail_load_job(
        spark, sources, database, "custordprodpay", f"{scratch}/mart", f"{scratch}/landing", f"{scratch}/export", index
    )


def test_two_runs_replace_the_landed_copies_and_append_the_mart(spark, scratch):
    root = data_dir("sf0.001")
    sources = retail_load.RetailSources(root=root)
    first = _load(spark, sources, scratch, "lf_mart")
    mart = spark.table("lf_mart.custordprodpay")
    expected = retail.retail_mart(spark, root)
    assert rows_of_spark(mart) == rows_of_spark(expected)
    assert [(f.name, f.dataType.simpleString()) for f in mart.schema.fields] == ops.MART_SCHEMA

    second = _load(spark, sources, scratch, "lf_mart")
    assert rows_of_spark(first) == rows_of_spark(second)
    assert_same(second, duck(root), retail_load.RETAIL_LAKE_LOAD_SQL)
    assert spark.table("lf_mart.custordprodpay").count() == 2 * expected.count()
    assert rows_of_spark(spark.table("lf_mart.cust_payment")) == rows_of_spark(retail.customer_payments(spark, root))
    assert rows_of_spark(spark.table("lf_mart.order_products")) == rows_of_spark(retail.order_products(spark, root))
    exported = spark.read.option("header", True).csv(f"{scratch}/export")
    assert exported.columns == ["payment_record"]
    assert rows_of_spark(exported) == rows_of_spark(retail.payment_export(spark, root))
    assert spark.read.json(f"{scratch}/index/custvisit").count() == 2 * expected.count()


def test_query_reports_the_run(spark):
    root = data_dir("odd")
    assert_same(retail_load.retail_lake_load(spark, root), duck(root), retail_load.RETAIL_LAKE_LOAD_SQL)


def test_empty_sources_report_zero_rows(spark, scratch):
    for name in ("retail_customers", "payments", "retail_orders", "orderdetails", "products"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{scratch}/in/{name}.parquet")
    report = _load(spark, retail_load.RetailSources(root=f"{scratch}/in"), scratch, "lf_empty").collect()
    assert len(report) == 5 and all(r.rows == r.customers == 0 for r in report)


def test_database_joins_are_read_once_in_ranges(spark, monkeypatch):
    """Every range predicate is one query of the join; together they give each row once, null keys included."""
    root, asked = data_dir("odd"), []
    names = {"customers": "retail_customers", "payments": "payments", "orders": "retail_orders", "orderdetails": "orderdetails", "products": "products"}
    for view, name in names.items():
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if view == "customers":
            table = table.withColumn("city", F.when(F.col("customerNumber") % 7 != 0, F.col("city")))
        table.createOrReplaceTempView(view)

    def jdbc(self, url, table, predicates=None, properties=None):
        """Spark SQL over views in the place of the database."""
        slices = [spark.sql(f"SELECT * FROM {table} WHERE {p}") for p in predicates or ["1 = 1"]]
        asked.append((table, len(slices)))
        out = slices[0]
        for part in slices[1:]:
            out = out.unionByName(part)
        return out

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    sources = retail_load.RetailSources(conn=JdbcConnection("jdbc:mysql://db/shop"), num_ranges=5)
    paid, ordered = sources.customer_payments(spark), sources.order_products(spark)
    want = ops.customer_payments(spark.table("customers"), spark.table("payments"))
    assert rows_of_spark(paid) == rows_of_spark(want) and paid.columns == ops.CUSTOMER_PAYMENT_COLUMNS
    assert rows_of_spark(ordered) == rows_of_spark(retail.order_products(spark, root)) and ordered.columns == ops.ORDER_PRODUCT_COLUMNS
    joins = [parts for table, parts in asked if " extract" in table]
    assert joins == [5, 5]


def test_rows_are_counted_while_written(spark, scratch):
    rows, count = count_written(spark.range(7).repartition(3))
    rows.write.parquet(f"{scratch}/seven")
    assert count() == 7


def test_documents_of_an_offline_index_are_compressed(spark, scratch):
    # Invented documents that differ in their number only.
    docs = spark.range(5000, numPartitions=1).select("id", F.repeat(F.lit("same words "), 10).alias("text"))
    index = SearchIndex("docs", path=scratch)
    index.write(docs)
    folder = f"{scratch}/docs/batch_id=0"
    assert sum(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)) < 5000 * 110 / 5
    assert rows_of_spark(index.read_documents(spark)) == rows_of_spark(docs)
