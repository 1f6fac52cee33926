"""Relational sources read through Spark's JDBC reader.

Connection settings arrive as parameters (a ``JdbcConnection`` built from a
properties file or a dict); the password is never logged or put in a repr.
"""

from __future__ import annotations

import configparser
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    extra: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = dict(self.extra)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props

    def __str__(self) -> str:
        return f"JdbcConnection(url={self.url!r}, user={self.user!r})"

    @classmethod
    def from_properties_file(cls, path: str, database: str | None = None) -> JdbcConnection:
        """Read ``driver``, ``host``, ``port``, ``user`` and ``pass`` from a file.

        The URL is ``<host>:<port>/<database>`` when a database is named.
        """
        parser = configparser.ConfigParser()
        with open(path, encoding="utf-8") as fh:
            parser.read_string("[conn]\n" + fh.read())
        conf = parser["conn"]
        host = conf.get("host", "")
        port = conf.get("port", "")
        url = f"{host}:{port}" if port else host
        if database:
            url = f"{url}/{database}"
        return cls(url=url, user=conf.get("user"), password=conf.get("pass"), driver=conf.get("driver"))


def jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str) -> DataFrame:
    """Read a whole table over one connection."""
    return spark.read.jdbc(conn.url, table, properties=conn.properties())


def jdbc_query(spark: SparkSession, conn: JdbcConnection, sql: str, alias: str = "q") -> DataFrame:
    """Run ``sql`` inside the database (for example a join) and read its result."""
    return spark.read.jdbc(conn.url, f"({sql}) {alias}", properties=conn.properties())


def key_range_predicates(column_sql: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """Disjoint predicates that together cover every value of an integer key.

    ``column_sql`` is the key as the target dialect quotes it (``"id"`` for
    most databases, a backticked name for Spark SQL).

    The inner ranges split ``[lower, upper]`` evenly; the first predicate also
    takes everything below ``lower`` and the null keys, the last everything
    above ``upper``, so rows inserted after the bounds were read still land in
    exactly one range.
    """
    num_ranges = max(1, int(num_ranges))
    span = upper - lower + 1
    step = max(1, -(-span // num_ranges))
    cuts = [lower + i * step for i in range(1, num_ranges) if lower + i * step <= upper]
    q = column_sql
    if not cuts:
        return ["1 = 1"]
    preds = [f"{q} < {cuts[0]} OR {q} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{q} >= {lo} AND {q} < {hi}")
    preds.append(f"{q} >= {cuts[-1]}")
    return preds


def string_range_predicates(column_sql: str, cuts: list[str]) -> list[str]:
    """Disjoint predicates over a text or date key, split at the rising ``cuts``.

    The first range also takes the null keys, so every row is read exactly
    once.  Cuts must rise in the database's own order, which may differ from
    Python's; ``jdbc_value_ranges`` takes them from the database.
    """
    cuts = list(dict.fromkeys(cuts))

    def lit(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"

    if not cuts:
        return ["1 = 1"]
    preds = [f"{column_sql} < {lit(cuts[0])} OR {column_sql} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column_sql} >= {lit(lo)} AND {column_sql} < {lit(hi)}")
    preds.append(f"{column_sql} >= {lit(cuts[-1])}")
    return preds


def read_in_ranges(
    read_where: Callable[[str], DataFrame], predicates: list[str]
) -> DataFrame:
    """Read one slice per predicate and stack them; each slice is its own scan."""
    return reduce(DataFrame.unionByName, [read_where(p) for p in predicates])


def quoted_column(spark: SparkSession, url: str, column: str) -> str:
    """``column`` as the database behind ``url`` quotes identifiers."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


def jdbc_key_bounds(spark: SparkSession, conn: JdbcConnection, table: str, column: str) -> tuple[int, int]:
    """Smallest and largest key, computed inside the database."""
    key = quoted_column(spark, conn.url, column)
    row = jdbc_query(spark, conn, f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", "bounds").first()
    values = {k.lower(): v for k, v in row.asDict().items()}
    return (int(values["lo"] or 0), int(values["hi"] or 0))


def jdbc_partitioned(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    column: str,
    num_ranges: int = 4,
) -> DataFrame:
    """Read ``table`` in ``num_ranges`` parallel key ranges (nulls included).

    Bounds come from the table's own minimum and maximum, so ranges never
    miss keys outside fixed guesses; every row is read exactly once.
    """
    lo, hi = jdbc_key_bounds(spark, conn, table, column)
    preds = key_range_predicates(quoted_column(spark, conn.url, column), lo, hi, num_ranges)
    return spark.read.jdbc(conn.url, table, predicates=preds, properties=conn.properties())


def value_cuts_sql(column_sql: str, table: str, num_ranges: int) -> str:
    """SQL for the smallest value of each of ``num_ranges`` equal parts of a key, with the part's number."""
    parts = f"SELECT {column_sql} AS v, NTILE({max(1, int(num_ranges))}) OVER (ORDER BY {column_sql}) AS part FROM {table} WHERE {column_sql} IS NOT NULL"
    return f"SELECT part, MIN(v) AS cut FROM ({parts}) parts GROUP BY part"


def jdbc_value_ranges(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    column: str,
    num_ranges: int = 4,
    cuts_from: str | None = None,
) -> DataFrame:
    """Read ``table`` in parallel ranges of a text or date column (nulls included).

    The database itself cuts its rows into ``num_ranges`` parts of equal size.
    ``table`` may be a join in brackets with an alias; the cuts then come from
    ``cuts_from``, the base table that holds the column, so that the join runs
    once per range and no more.
    """
    key = quoted_column(spark, conn.url, column)
    rows = jdbc_query(spark, conn, value_cuts_sql(key, cuts_from or table, num_ranges), "cuts").collect()
    cuts = [str(cut) for _, cut in sorted((tuple(r) for r in rows), key=lambda r: r[0])]
    return spark.read.jdbc(conn.url, table, predicates=string_range_predicates(key, cuts[1:]), properties=conn.properties())


def frame_key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Min and max of a key of any DataFrame source (one-row aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))
