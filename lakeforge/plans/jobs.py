"""Batch jobs with side effects: the retail lake load and the dimension loads.

Every job takes its sources, sinks and connection settings as parameters;
``main`` exposes them on the command line, for example::

    spark-submit lakeforge/plans/jobs.py scd1 --history hdfs:///dim/quotes \
        --delta hdfs:///landing/quotes/2026-06-30.csv
"""

from __future__ import annotations

import argparse
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import scd
from lakeforge.plans.retail_load import RetailSources, retail_load_job
from lakeforge.operators.weblog import parse_weblog, weblog_rejects
from lakeforge.sources.files import QUOTE_CSV_SCHEMA, csv_scan
from lakeforge.sources.jdbc import JdbcConnection
from lakeforge.sources.sinks import (
    SearchIndex,
    csv_options,
    latest_snapshot,
    publish_snapshot,
)

log = logging.getLogger(__name__)


def scd1_job(
    spark: SparkSession,
    history_base: str,
    delta_path: str,
    header: bool = True,
    single_file: bool = False,
) -> str | None:
    """Merge a delta CSV into the quote history and publish a new snapshot.

    A missing history is a first load; an empty delta publishes nothing.
    Both directions use the same header setting, and the new history is
    written completely before it becomes the current snapshot.
    """
    delta = csv_scan(spark, delta_path, QUOTE_CSV_SCHEMA, header).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if delta.isEmpty():
            log.info("empty delta %s; history unchanged", delta_path)
            return None
        current = latest_snapshot(spark, history_base)
        if current is None:
            merged = delta
        else:
            history = csv_scan(spark, current, QUOTE_CSV_SCHEMA, header)
            merged = scd.scd1_merge(history, delta, ["id"])
        return publish_snapshot(
            merged, history_base, fmt="csv", single_file=single_file,
            options=csv_options(header),
        )
    finally:
        delta.unpersist()


def scd1_distinct_job(
    spark: SparkSession, target_base: str, staging: DataFrame, rejects_path: str, key: str = "id"
) -> str:
    """Set-semantics type-1 load: rejects null keys, then publishes the merged target."""
    staging = staging.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staging.where(F.col(key).isNull()).write.mode("append").parquet(rejects_path)
        current = latest_snapshot(spark, target_base)
        target = spark.read.parquet(current) if current else spark.createDataFrame([], staging.schema)
        merged = scd.scd1_merge_distinct(target, staging, key)
        return publish_snapshot(merged, target_base)
    finally:
        staging.unpersist()


def scd2_job(
    spark: SparkSession,
    target_base: str,
    staging: DataFrame,
    key: str = "idColumn",
    version_col: str = "verColumn",
    order_by: tuple[str, ...] = ("Column3", "Column1", "Column2"),
    slice_by_day: bool = True,
) -> str:
    """Append one staging load to the type-2 dimension and publish a new snapshot.

    The load starts from the last committed snapshot, so a retried load that
    failed before publishing does not add its versions twice.  With
    ``slice_by_day`` a key's staged rows are numbered per day of the first
    order column and offset by earlier days, so one very large key does not
    land in a single task.
    """
    current = latest_snapshot(spark, target_base)
    if current:
        target = spark.read.parquet(current)
    else:
        fields = [f"`{key}` bigint", f"`{version_col}` int"] + [
            f"`{f.name}` {f.dataType.simpleString()}" for f in staging.schema.fields if f.name != key
        ]
        target = spark.createDataFrame([], ", ".join(fields))
    slice_col = F.to_date(F.col(order_by[0])) if slice_by_day else None
    merged = scd.scd2_append(target, staging.select(*[c for c in target.columns if c != version_col]),
                             key, version_col, list(order_by), slice_col=slice_col)
    return publish_snapshot(merged, target_base)


def weblog_load_job(
    spark: SparkSession, lines: DataFrame, parsed_base: str, rejects_base: str
) -> tuple[str, str]:
    """Parse raw access-log lines; publish the parsed rows and the rejected lines.

    Lines with fewer than 17 comma-separated tokens go to the rejects table
    with their token count.  Both outputs are new snapshots, so a rerun never
    overwrites what a reader is using.
    """
    lines = lines.select("value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed = publish_snapshot(parse_weblog(lines), parsed_base)
        rejects = publish_snapshot(weblog_rejects(lines), rejects_base)
        return parsed, rejects
    finally:
        lines.unpersist()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeforge.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    r = sub.add_parser("retail")
    r.add_argument("--jdbc-properties")
    r.add_argument("--database-name", help="source database in the connection URL")
    r.add_argument("--orders-database-name", help="source database of the orders, if another")
    r.add_argument("--parquet-root", help="read the extracts from parquet tables instead")
    r.add_argument("--ranges", type=int, default=4)
    r.add_argument("--mart-database", default="retail_mart")
    r.add_argument("--mart-table", default="custordprodpay")
    r.add_argument("--mart-location", required=True)
    r.add_argument("--landing", required=True, help="folder of the landed extracts")
    r.add_argument("--export", required=True)
    r.add_argument("--index", default="custvisit")
    r.add_argument("--index-nodes")
    r.add_argument("--index-path")
    r.add_argument("--salt-buckets", type=int, default=32,
                   help="split the payment-by-line pairs of very active customers over this many tasks")
    s1 = sub.add_parser("scd1")
    s1.add_argument("--history", required=True)
    s1.add_argument("--delta", required=True)
    s1.add_argument("--no-header", action="store_true")
    s1.add_argument("--single-file", action="store_true")
    s1d = sub.add_parser("scd1-distinct")
    s1d.add_argument("--target", required=True)
    s1d.add_argument("--staging", required=True, help="parquet folder of the staging load")
    s1d.add_argument("--rejects", required=True)
    wl = sub.add_parser("weblog")
    wl.add_argument("--lines", required=True, help="folder of raw access-log text files")
    wl.add_argument("--parsed", required=True)
    wl.add_argument("--rejects", required=True)
    s2 = sub.add_parser("scd2")
    s2.add_argument("--target", required=True)
    s2.add_argument("--staging", required=True, help="parquet folder of the staging load")
    args = parser.parse_args(argv)

    from lakeforge.session import build_session

    spark = build_session(f"lakeforge-{args.job}")
    if args.job == "retail":
        conn, orders_conn = (
            JdbcConnection.from_properties_file(args.jdbc_properties, name) if args.jdbc_properties else None
            for name in (args.database_name, args.orders_database_name or args.database_name)
        )
        retail_load_job(
            spark, RetailSources(conn, orders_conn, args.parquet_root, args.ranges),
            args.mart_database, args.mart_table, args.mart_location, args.landing, args.export,
            SearchIndex(args.index, nodes=args.index_nodes, path=args.index_path),
            salt_buckets=args.salt_buckets,
        ).show(truncate=False)
    elif args.job == "scd1":
        scd1_job(spark, args.history, args.delta, header=not args.no_header, single_file=args.single_file)
    elif args.job == "weblog":
        weblog_load_job(spark, spark.read.text(args.lines), args.parsed, args.rejects)
    elif args.job == "scd1-distinct":
        scd1_distinct_job(spark, args.target, spark.read.parquet(args.staging), args.rejects)
    else:
        scd2_job(spark, args.target, spark.read.parquet(args.staging))


if __name__ == "__main__":
    main()
