"""Batch jobs and format round trips: ORC mart load, CSV dimension loads, XML, range reads."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from lakeforge.operators import retail as retail_ops
from lakeforge.plans import dimensions, jobs, retail
from lakeforge.sources.files import QUOTE_CSV_SCHEMA, STATUS_XML_SCHEMA, csv_scan, xml_scan
from lakeforge.sources.jdbc import key_range_predicates, read_in_ranges
from lakeforge.sources.sinks import SearchIndex, csv_write_single, latest_snapshot, publish_snapshot


def _write_csv(df, path, header=True):
    csv_write_single(df, path, header)


@pytest.mark.parametrize("header", [True, False])
def test_scd1_job_over_csv_loads(spark, scratch, header):
    root = data_dir("odd")
    feed = spark.read.parquet(f"{root}/quote_feed.parquet")
    base = os.path.join(scratch, "history")
    assert latest_snapshot(spark, base) is None
    loads = sorted(r[0] for r in feed.select("load_no").distinct().collect())
    for n in loads:
        path = os.path.join(scratch, f"load{n}")
        _write_csv(feed.where(F.col("load_no") == n).select(*dimensions.QUOTE_COLUMNS), path, header)
        jobs.scd1_job(spark, base, path, header=header)
    # An empty delta leaves the history alone.
    before = latest_snapshot(spark, base)
    empty = os.path.join(scratch, "empty")
    _write_csv(feed.where(F.lit(False)).select(*dimensions.QUOTE_COLUMNS), empty, header)
    assert jobs.scd1_job(spark, base, empty, header=header) is None
    assert latest_snapshot(spark, base) == before
    history = csv_scan(spark, before, QUOTE_CSV_SCHEMA, header)
    assert rows_of_spark(history) == rows_of_spark(dimensions.scd1_merge(spark, root))


def test_scd1_single_file_on_request(spark, scratch):
    root = data_dir("sf0.001")
    feed = spark.read.parquet(f"{root}/quote_feed.parquet").where("load_no = 0").select(*dimensions.QUOTE_COLUMNS)
    path = os.path.join(scratch, "load0")
    _write_csv(feed, path)
    snap = jobs.scd1_job(spark, os.path.join(scratch, "h"), path, single_file=True)
    assert len([f for f in os.listdir(snap) if f.startswith("part-")]) == 1


def test_dimension_jobs_load_by_load(spark, scratch):
    root = data_dir("odd")
    quotes = spark.read.parquet(f"{root}/quote_feed.parquet")
    staging = spark.read.parquet(f"{root}/dim_staging.parquet")
    for n in sorted(r[0] for r in quotes.select("load_no").distinct().collect()):
        load = quotes.where(F.col("load_no") == n).select(*dimensions.QUOTE_COLUMNS)
        jobs.scd1_distinct_job(spark, os.path.join(scratch, "t1"), load, os.path.join(scratch, "rejects"))
    for n in sorted(r[0] for r in staging.select("load_no").distinct().collect()):
        jobs.scd2_job(spark, os.path.join(scratch, "t2"), staging.where(F.col("load_no") == n).drop("load_no"))
    t1 = spark.read.parquet(latest_snapshot(spark, os.path.join(scratch, "t1")))
    assert rows_of_spark(t1) == rows_of_spark(dimensions.scd1_merge_distinct(spark, root))
    rejects = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert rejects.count() == dimensions.scd1_rejects(spark, root).count()
    t2 = spark.read.parquet(latest_snapshot(spark, os.path.join(scratch, "t2")))
    assert rows_of_spark(t2) == rows_of_spark(dimensions.scd2_append(spark, root))


def test_failed_publish_keeps_previous_snapshot(spark, scratch):
    base = os.path.join(scratch, "dim")
    first = publish_snapshot(spark.range(3), base)
    failing = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("id"))
    with pytest.raises(Exception):
        publish_snapshot(failing, base)
    assert latest_snapshot(spark, base) == first


def test_csv_round_trip_keeps_multiline_comments(spark, scratch):
    orders = spark.read.parquet(f"{data_dir('odd')}/retail_orders.parquet").select("orderNumber", "comments")
    path = os.path.join(scratch, "orders")
    _write_csv(orders, path)
    back = csv_scan(spark, path, orders.schema, multi_line=True)
    assert rows_of_spark(back) == rows_of_spark(orders)


def test_xml_status_lookup_round_trip(spark, scratch):
    status = spark.read.parquet(f"{data_dir('sf0.01')}/http_status.parquet")
    path = os.path.join(scratch, "status")
    status.write.option("rowTag", "httpstatus").option("rootTag", "statuses").xml(path)
    back = xml_scan(spark, path, "httpstatus", STATUS_XML_SCHEMA)
    assert rows_of_spark(back) == rows_of_spark(status)


@pytest.mark.parametrize("ranges", [1, 2, 4, 7])
def test_range_read_covers_every_row_once(spark, scratch, ranges):
    rows = [(None, "n")] + [(i, str(i)) for i in range(-3, 40)]
    path = os.path.join(scratch, "t")
    spark.createDataFrame(rows, "k bigint, v string").write.parquet(path)
    preds = key_range_predicates("`k`", 0, 30, ranges)
    got = read_in_ranges(lambda p: spark.read.parquet(path).where(p), preds)
    assert rows_of_spark(got) == rows_of_spark(spark.read.parquet(path))


def test_jdbc_partitioned_read_lands_table_unchanged(spark):
    root = data_dir("odd")
    got = retail.jdbc_partitioned_read(spark, root, num_ranges=5)
    assert rows_of_spark(got) == rows_of_spark(spark.read.parquet(f"{root}/retail_customers.parquet"))


def test_table_replace_reads_its_own_table(spark, scratch):
    from lakeforge.sources.sinks import orc_table_create, table_replace

    cols = [("id", "bigint"), ("v", "string")]
    orc_table_create(spark, "lf_dim", "quotes", cols, os.path.join(scratch, "start"))
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string").write.insertInto("lf_dim.quotes")
    current = spark.table("lf_dim.quotes")
    staging = spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, v string")
    from lakeforge.operators.scd import scd1_merge_distinct

    table_replace(spark, scd1_merge_distinct(current, staging, "id"), "lf_dim.quotes", os.path.join(scratch, "dim"))
    assert sorted(tuple(r) for r in spark.table("lf_dim.quotes").collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_sql_over_views_and_schema_inference(spark, scratch):
    from lakeforge.operators.broker import infer_json_schema
    from lakeforge.sources.tables import sql_over_views

    # Made-up messages for the test.
    msgs = spark.createDataFrame([('{"a": 1, "b": {"c": "x"}}',), ('{"a": 2}',), (None,)], "value string")
    schema = infer_json_schema(msgs, "value", os.path.join(scratch, "json"))
    assert schema.simpleString() == "struct<a:bigint,b:struct<c:string>>"
    out = sql_over_views(spark, "SELECT count(*) AS n FROM m WHERE value IS NOT NULL", m=msgs).first().n
    assert out == 2


def test_string_key_ranges_cover_every_row_once(spark, scratch):
    from lakeforge.sources.jdbc import string_range_predicates

    # Made-up product codes for the test, with a quote, a null and non-ASCII text.
    rows = [(None,), ("S10_1",), ("S12_9",), ("S18'x",), ("Z",), ("é",), ("",), ("S12_9",)]
    path = os.path.join(scratch, "codes")
    spark.createDataFrame(rows, "code string").write.parquet(path)
    for cuts in ([], ["S12"], ["S12", "S18'x", "T"]):
        preds = string_range_predicates("`code`", cuts)
        got = read_in_ranges(lambda p: spark.read.parquet(path).where(p), preds)
        assert rows_of_spark(got) == rows_of_spark(spark.read.parquet(path))


@pytest.mark.parametrize("column", ["productCode", "orderDate"])
def test_value_ranges_cut_a_table_evenly(spark, column):
    from lakeforge.sources.jdbc import string_range_predicates, value_cuts_sql

    name = "products" if column == "productCode" else "retail_orders"
    table = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
    table.createOrReplaceTempView("cut_source")
    cuts = [str(r.cut) for r in spark.sql(value_cuts_sql(f"`{column}`", "cut_source", 4)).orderBy("part").collect()]
    slices = [table.where(p).count() for p in string_range_predicates(f"`{column}`", cuts[1:])]
    assert len(slices) == 4 and sum(slices) == table.count()
    assert max(slices) < table.count() / 2


def test_connection_settings_never_show_the_password(scratch):
    from lakeforge.sources.jdbc import JdbcConnection

    path = os.path.join(scratch, "conn.properties")
    # Made-up connection settings for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("driver=org.example.Driver\nhost=jdbc:example://db\nport=3306\nuser=loader\npass=not-a-real-secret\n")
    conn = JdbcConnection.from_properties_file(path, "shop")
    assert conn.url == "jdbc:example://db:3306/shop"
    assert conn.properties()["password"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(conn) and "not-a-real-secret" not in str(conn)
