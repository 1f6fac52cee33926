"""Writers: delimited exports, ORC mart tables, snapshots, per-batch folders, search documents.

Writers never overwrite data they are reading.  A table that is rebuilt from
itself (a dimension merge) is published as a new snapshot folder; readers
take the newest committed snapshot, so a failed run leaves the previous one
intact.  Stream sinks write one folder per batch id and overwrite only that
folder, so a replayed batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources.files import list_dirs, path_exists

SNAPSHOT_PREFIX = "snapshot="
BATCH_PREFIX = "batch_id="


# Written values stay exactly as they are: Spark's CSV writer would otherwise
# trim leading and trailing blanks, which the reader then cannot restore.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_options(header: bool) -> dict[str, str]:
    return {"header": str(bool(header)).lower(), **CSV_WRITE_OPTIONS}


def csv_write(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a CSV folder, with a header line by default."""
    df.write.mode("overwrite").options(**csv_options(header)).csv(path)


def csv_write_single(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a CSV folder with exactly one part file (small outputs only)."""
    csv_write(df.repartition(1), path, header)


def text_pairs(df: DataFrame, key: str, count: str) -> DataFrame:
    """``(key,count)`` text lines."""
    return df.select(F.format_string("(%s,%d)", F.col(key), F.col(count)).alias("value"))


# ---------------------------------------------------------------- snapshots


def new_snapshot_name() -> str:
    return f"{SNAPSHOT_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, base: str) -> str | None:
    """Path of the newest committed snapshot under ``base`` (or None)."""
    names = sorted(n for n in list_dirs(spark, base) if n.startswith(SNAPSHOT_PREFIX))
    for name in reversed(names):
        candidate = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def publish_snapshot(
    df: DataFrame,
    base: str,
    fmt: str = "parquet",
    single_file: bool = False,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` completely as a new snapshot folder and return its path.

    The snapshot becomes visible to ``latest_snapshot`` only once Spark's
    commit has written ``_SUCCESS``; the previous snapshot is never touched.
    """
    target = f"{base.rstrip('/')}/{new_snapshot_name()}"
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)
    return target


# ------------------------------------------------------------------ tables


def orc_table_create(
    spark: SparkSession, database: str, table: str, columns: Sequence[tuple[str, str]], location: str
) -> None:
    """Create the database and an external ORC table at ``location`` if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING ORC LOCATION '{location}'"
    )


def table_append(df: DataFrame, qualified_table: str, columns: Sequence[tuple[str, str]]) -> None:
    """Append rows, cast explicitly to the table's declared column types."""
    typed = df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])
    typed.write.insertInto(qualified_table, overwrite=False)


def table_replace(
    spark: SparkSession,
    df: DataFrame,
    qualified_table: str,
    base: str,
    fmt: str = "orc",
    before_switch: Callable[[DataFrame], None] | None = None,
) -> str:
    """Replace a table's contents with ``df``, which may read that same table.

    The result is written completely to a new snapshot folder under ``base``
    first; only then is the table pointed at it.  A failure before the switch
    leaves the table as it was, and the previous folder is kept.
    ``before_switch`` is called with the complete new rows while the table
    still holds the old ones.
    """
    target = publish_snapshot(df, base, fmt=fmt)
    if before_switch:
        before_switch(spark.read.schema(df.schema).format(fmt).load(target))
    spark.sql(f"ALTER TABLE {qualified_table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(qualified_table)
    return target


def land_table(df: DataFrame, database: str, table: str, base: str) -> DataFrame:
    """Replace a staging table (created if absent) with ``df`` and return the landed rows.

    The rows are written once, to a new folder under ``base``, before the
    table points at them. Folders of earlier loads are left to the lake's own
    clean-up.
    """
    spark, name = df.sparkSession, f"`{database}`.`{table}`"
    orc_table_create(spark, database, table, [(f.name, f.dataType.simpleString()) for f in df.schema.fields], f"{base}/new")
    table_replace(spark, df, name, base)
    return spark.table(name)


def count_written(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """``df`` and a function that tells, after its next write, how many rows were written."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), lambda: seen.get.get("rows", 0)


# ------------------------------------------------------------- stream sinks


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/{BATCH_PREFIX}{int(batch_id)}"


def write_batch(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet", **options: str) -> str:
    """Overwrite the folder of one batch id; a replay replaces its own output."""
    target = batch_path(base, batch_id)
    df.write.mode("overwrite").format(fmt).options(**options).save(target)
    return target


def write_partitions(df: DataFrame, base: str, column: str, gathered: bool = False) -> None:
    """Replace the folders of the values that ``column`` takes in ``df``; other folders under ``base`` stay.

    ``gathered`` tells that rows with equal values are in one task already.
    """
    rows = df if gathered else df.repartition(column)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(base)


def read_batches(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """All batch folders under ``base``, with their ``batch_id`` column."""
    return spark.read.format(fmt).load(base)


@dataclass(frozen=True)
class SearchIndex:
    """A search index target.

    With ``nodes`` set, documents go to the search cluster through its Spark
    connector.  Without it they are written as JSON documents in gzip files, one
    folder per batch, which a bulk loader can ship and ``read_documents`` can query.
    """

    index: str
    id_column: str | None = None
    nodes: str | None = None
    port: str = "9200"
    path: str | None = None
    version_column: str | None = None
    order_columns: tuple[str, ...] = ()
    hidden_columns: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)

    def write(self, docs: DataFrame, batch_id: int = 0) -> None:
        if self.nodes:
            writer = (
                docs.write.format("org.elasticsearch.spark.sql")
                .option("es.nodes", self.nodes)
                .option("es.port", self.port)
                .option("es.resource", self.index)
                .option("es.index.auto.create", "true")
            )
            if self.id_column:
                writer = writer.option("es.mapping.id", self.id_column).option("es.write.operation", "index")
            if self.version_column:
                writer = writer.option("es.mapping.version", self.version_column)
            if self.hidden_columns:
                writer = writer.option("es.mapping.exclude", ",".join(self.hidden_columns))
            for k, v in self.options.items():
                writer = writer.option(k, v)
            writer.mode("append").save()
            return
        if not self.path:
            raise ValueError("a search index needs either nodes or a local path")
        write_batch(docs, f"{self.path.rstrip('/')}/{self.index}", batch_id, fmt="json", compression="gzip")

    def read_documents(self, spark: SparkSession, schema=None) -> DataFrame:
        """Documents the offline index holds.

        Per id, the copy greatest by ``order_columns`` wins, else the copy of
        the latest batch (a plain replacement).  Hidden columns are dropped.
        """
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        docs = reader.json(f"{self.path.rstrip('/')}/{self.index}")
        visible = [c for c in docs.columns if c != "batch_id" and c not in self.hidden_columns]
        if not self.id_column:
            return docs.select(*visible)
        order = list(self.order_columns) or ["batch_id"]
        best = docs.groupBy(self.id_column).agg(
            F.max(F.struct(*order, *[c for c in visible if c not in order])).alias("_d")
        )
        return best.select(*[F.col(f"_d.{c}").alias(c) for c in visible])
