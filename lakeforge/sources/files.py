"""File readers: CSV with a declared schema, XML lookups, raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the quote history and delta CSV files.  The misspelt
# column name ``exchang`` is the files' own header.
QUOTE_CSV_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("exchang", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("timestamp", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Declared schema of the http status lookup (one ``httpstatus`` element per code).
STATUS_XML_SCHEMA = T.StructType(
    [
        T.StructField("cd", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("desc", T.StringType()),
    ]
)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, multi_line: bool = False) -> DataFrame:
    """Comma-separated files with the declared schema (no inference pass).

    A quoted empty value stays an empty string; only a missing one is null.
    ``multi_line`` reads quoted fields with line breaks, at the price of one
    task per file.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", multi_line)
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def xml_scan(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element; with ``schema`` no inference pass is made.

    Values keep their surrounding blanks: a trailing blank in a lookup value
    is data (it decides which group a row falls in), not formatting.
    """
    reader = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files in a single ``value`` column."""
    return spark.read.text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]
