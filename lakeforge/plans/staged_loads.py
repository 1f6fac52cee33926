"""Type-1 dimension loads through a staging table.

Each load replaces the staging table with its extract, sets rows without a
key aside, merges the rest into the final table and reports what it did. The
final table is pointed at its new rows only once they are completely written,
so a load that fails leaves it as it was and can be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import scd
from lakeforge.plans.dimensions import QUOTE_COLUMNS
from lakeforge.session import scratch_path
from lakeforge.sources.sinks import count_written, land_table, orc_table_create, table_replace, write_batch
from lakeforge.sources.tables import read_table

REPORT_SCHEMA = "load_no int, staged bigint, rejected bigint, new_ids bigint, replaced_ids bigint, final_rows bigint"


def staged_load_job(
    spark: SparkSession,
    extract: DataFrame,
    load_no: int,
    database: str,
    table: str,
    base: str,
    rejects_path: str,
    changes_path: str | None = None,
    key: str = "id",
) -> tuple:
    """Load one extract into ``database.table`` by way of ``<table>_staging``; returns a row of ``REPORT_SCHEMA``.

    New table folders go under ``base``. Rows with a null key go to the
    folder of ``load_no`` under ``rejects_path``, which a repeated load
    replaces. With ``changes_path``, the rows that came and went are published
    there, also per load: after the new rows are complete and before the table
    shows them, so a repeated load publishes the same changes again, and one
    that ended well adds nothing when it is run twice.
    """
    final = f"`{database}`.`{table}`"
    extract, staged = count_written(extract)
    staging = land_table(extract, database, f"{table}_staging", f"{base}/staging")
    orc_table_create(spark, database, table, [(f.name, f.dataType.simpleString()) for f in staging.schema.fields], f"{base}/final/new")
    rejects, rejected = count_written(staging.where(F.col(key).isNull()))
    write_batch(rejects, rejects_path, load_no)

    target = spark.table(final)
    staged_ids = staging.where(F.col(key).isNotNull()).select(key).distinct()
    held = target.select(key).distinct().withColumn("_held", F.lit(True))
    ids = staged_ids.join(held, key, "left").agg(F.count("*").alias("all"), F.count("_held").alias("held")).first()

    def publish_changes(new: DataFrame) -> None:
        old_rows, new_rows = (side.join(staged_ids, key, "left_semi") for side in (target, new))
        changes = scd.changed_rows(old_rows, new_rows)
        if not changes.isEmpty():
            write_batch(changes, changes_path, load_no)

    merged, final_rows = count_written(scd.scd1_merge_distinct(target, staging, key))
    table_replace(spark, merged, final, f"{base}/final", before_switch=publish_changes if changes_path else None)
    return load_no, staged(), rejected(), ids["all"] - ids["held"], ids["held"], final_rows()


def scd1_staged_load(spark: SparkSession, root: str) -> DataFrame:
    """All loads of the quote feed, staged and merged one after the other into a new dimension; one report row per load."""
    feed = read_table(spark, root, "quote_feed")
    work = scratch_path(spark, "staged-loads")
    database = os.path.basename(work).replace("-", "_")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{work}/database'")
    loads = sorted(r.load_no for r in feed.select("load_no").distinct().collect())
    report = [
        staged_load_job(spark, feed.where(F.col("load_no") == n).select(*QUOTE_COLUMNS), n, database, "quotes", work, f"{work}/rejects")
        for n in loads
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


# Reference SQL for DuckDB over the same tables.

SCD1_STAGED_LOAD_SQL = """
WITH f AS (SELECT DISTINCT id, exchang, company, timestamp, value, load_no FROM quote_feed WHERE id IS NOT NULL),
k AS (SELECT id, load_no, lag(load_no) OVER w IS NOT NULL AS held, lead(load_no) OVER w AS until
      FROM (SELECT DISTINCT id, load_no FROM f) WINDOW w AS (PARTITION BY id ORDER BY load_no)),
s AS (SELECT load_no, count(*) AS staged, count(*) FILTER (WHERE id IS NULL) AS rejected FROM quote_feed GROUP BY load_no)
SELECT CAST(s.load_no AS INTEGER) AS load_no, staged, rejected,
       (SELECT count(*) FROM k WHERE k.load_no = s.load_no AND NOT held) AS new_ids,
       (SELECT count(*) FROM k WHERE k.load_no = s.load_no AND held) AS replaced_ids,
       (SELECT count(*) FROM f JOIN k USING (id, load_no) WHERE f.load_no <= s.load_no AND (until IS NULL OR until > s.load_no)) AS final_rows
FROM s
"""
