"""Dimension queries over the quote feed (type 1) and the staging loads (type 2).

``quote_feed`` holds the current history as load 0 and delta files as loads
1, 2, 3; ``dim_staging`` holds type-2 staging loads 1..4.  The queries compute
the dimension after all loads in one pass (see ``operators.scd``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import scd
from lakeforge.sources.tables import read_table

QUOTE_COLUMNS = ["id", "exchang", "company", "timestamp", "value"]
DIM_ORDER = ["Column3", "Column1", "Column2"]


def _quotes(spark, root):
    return read_table(spark, root, "quote_feed").select(*QUOTE_COLUMNS, "load_no")


def _staging(spark, root):
    return read_table(spark, root, "dim_staging").select("idColumn", "Column1", "Column2", "Column3", "load_no")


def scd1_merge(spark: SparkSession, root: str) -> DataFrame:
    """Quote history after applying delta loads 1..3 in order (multiset semantics)."""
    return scd.scd1_replay(_quotes(spark, root), "id", "load_no")


def scd1_merge_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Quote dimension after loads 0..3 with set semantics; null ids are rejected."""
    return scd.scd1_replay_distinct(_quotes(spark, root), "id", "load_no")


def scd1_merge_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Set-semantics type-1 merge with SQL ``NOT IN`` null rules after loads 0..3.

    This is what an overwrite statement filtering the target with
    ``id NOT IN (SELECT id FROM staging)`` computes load by load: a single
    null staging id removes every target row, and a null target id never
    survives a non-empty load.
    """
    return scd.scd1_replay_not_in(_quotes(spark, root), "id", "load_no")


def scd1_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows that cannot be merged because their id is missing."""
    return _quotes(spark, root).where(F.col("id").isNull()).select(
        "exchang", "company", "timestamp", "value", "load_no"
    )


def dimension_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each type-1 load brought into the quote dimension or removed from it, for copies elsewhere to follow."""
    changes = scd.scd1_replay_changes(_quotes(spark, root), "id", "load_no")
    return changes.select("load_no", "change", *QUOTE_COLUMNS)


def scd2_append(spark: SparkSession, root: str) -> DataFrame:
    """Version-numbered type-2 dimension after staging loads 1..4."""
    return scd.scd2_replay(
        _staging(spark, root), "idColumn", "verColumn", DIM_ORDER, "load_no",
        slice_col=F.to_date("Column3"),
    )


def scd2_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Highest version of every non-null key of the type-2 dimension."""
    return scd.current_rows(scd2_append(spark, root), "idColumn", "verColumn")


def scd2_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 dimension with validity ranges: each version valid until a later one's change time."""
    return scd.validity_ranges(scd2_append(spark, root), "idColumn", "verColumn", "Column3")


def staging_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing keys, distinct keys and repeated rows per staging load."""
    quotes = scd.load_summary(_quotes(spark, root), "quote_feed", "id", "load_no")
    staging = scd.load_summary(_staging(spark, root), "dim_staging", "idColumn", "load_no")
    return quotes.unionByName(staging)


# Reference SQL for DuckDB over the same tables.

SCD1_MERGE_SQL = """
WITH last AS (SELECT id, max(load_no) AS last_load FROM quote_feed WHERE id IS NOT NULL GROUP BY id)
SELECT q.id, q.exchang, q.company, q.timestamp, q.value
FROM quote_feed q LEFT JOIN last l ON q.id = l.id
WHERE q.id IS NULL OR q.load_no = l.last_load
"""

SCD1_MERGE_DISTINCT_SQL = """
WITH last AS (SELECT id, max(load_no) AS last_load FROM quote_feed WHERE id IS NOT NULL GROUP BY id)
SELECT DISTINCT q.id, q.exchang, q.company, q.timestamp, q.value
FROM quote_feed q JOIN last l ON q.id = l.id
WHERE q.load_no = l.last_load
"""

def _not_in_chain(loads: int) -> str:
    cols = "id, exchang, company, timestamp, value"
    parts = ["t0 AS (SELECT DISTINCT " + cols + " FROM quote_feed WHERE load_no = 0)"]
    for n in range(1, loads):
        parts.append(f"s{n} AS (SELECT {cols} FROM quote_feed WHERE load_no = {n})")
        parts.append(
            f"t{n} AS (SELECT * FROM t{n - 1} WHERE id NOT IN (SELECT id FROM s{n}) UNION SELECT * FROM s{n})"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM t{loads - 1}"


# Four loads (0..3), as the quote feed holds them.
SCD1_MERGE_NOT_IN_SQL = _not_in_chain(4)

def _change_chain(loads: int) -> str:
    """The dimension after each load, and the set differences between neighbours."""
    cols = "id, exchang, company, timestamp, value"
    parts, changes = [f"t0 AS (SELECT {cols} FROM quote_feed WHERE false)"], []
    for n in range(1, loads + 1):
        parts.append(f"s{n} AS (SELECT {cols} FROM quote_feed WHERE load_no = {n - 1} AND id IS NOT NULL)")
        parts.append(f"t{n} AS (SELECT * FROM t{n - 1} ANTI JOIN s{n} USING (id) UNION SELECT * FROM s{n})")
        for change, new, old in (("insert", n, n - 1), ("delete", n - 1, n)):
            changes.append(f"SELECT {n - 1} AS load_no, '{change}' AS change, * FROM (SELECT * FROM t{new} EXCEPT SELECT * FROM t{old})")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL ".join(changes)


DIMENSION_CHANGE_FEED_SQL = _change_chain(4)

SCD1_REJECTS_SQL = """
SELECT exchang, company, timestamp, value, load_no FROM quote_feed WHERE id IS NULL
"""

SCD2_APPEND_SQL = """
SELECT DISTINCT idColumn,
  CAST(CASE WHEN idColumn IS NULL
       THEN row_number() OVER (PARTITION BY load_no, idColumn IS NULL
                               ORDER BY Column3 NULLS FIRST, Column1 NULLS FIRST, Column2 NULLS FIRST)
       ELSE row_number() OVER (PARTITION BY idColumn
                               ORDER BY load_no, Column3 NULLS FIRST, Column1 NULLS FIRST, Column2 NULLS FIRST)
  END AS INTEGER) AS verColumn,
  Column1, Column2, Column3
FROM dim_staging
"""

SCD2_CURRENT_ROWS_SQL = f"""
SELECT idColumn, verColumn, Column1, Column2, Column3 FROM (
  SELECT *, row_number() OVER (PARTITION BY idColumn ORDER BY verColumn DESC) AS rn
  FROM ({SCD2_APPEND_SQL}) WHERE idColumn IS NOT NULL) WHERE rn = 1
"""

SCD2_VALIDITY_RANGES_SQL = f"""
SELECT idColumn, verColumn, Column1, Column2, Column3, Column3 AS valid_from,
       CASE WHEN later IS NOT NULL THEN greatest(Column3, later) END AS valid_to, is_current
FROM (
  SELECT *, min(Column3) OVER (PARTITION BY idColumn ORDER BY verColumn
                               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later,
         lead(verColumn) OVER (PARTITION BY idColumn ORDER BY verColumn) IS NULL AS is_current
  FROM ({SCD2_APPEND_SQL}) WHERE idColumn IS NOT NULL)
"""

STAGING_LOAD_SUMMARY_SQL = """
SELECT 'quote_feed' AS source_table, load_no, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_keys,
       count(DISTINCT id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_feed d WHERE d.load_no = q.load_no)) AS repeated_rows
FROM quote_feed q GROUP BY load_no
UNION ALL
SELECT 'dim_staging', load_no, count(*), count(*) FILTER (WHERE idColumn IS NULL), count(DISTINCT idColumn),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_staging d WHERE d.load_no = s.load_no))
FROM dim_staging s GROUP BY load_no
"""
