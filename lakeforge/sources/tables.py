"""Reading the lake's parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    Callers select only what they need; Catalyst prunes the scan's columns
    and pushes filters down to the parquet reader.
    """
    return spark.read.parquet(table_path(root, name))


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as session views under the given names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
