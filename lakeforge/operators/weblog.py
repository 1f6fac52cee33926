"""Access-log parsing: comma-separated lines to 18 declared string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output columns and the zero-based token each one takes.  Token 15 fills
# both referrer and referrer2; token 16 is the status code.
WEBLOG_FIELDS = [
    ("username", 0), ("ip", 1), ("dt", 2), ("day", 3), ("month", 4), ("time1", 5),
    ("yr", 6), ("hr", 7), ("mt", 8), ("sec", 9), ("tz", 10), ("verb", 11), ("page", 12),
    ("index", 13), ("fullpage", 14), ("referrer", 15), ("referrer2", 15), ("statuscd", 16),
]
MIN_TOKENS = 17

# Request time as logged, e.g. 01/Jun/2026:00:04:44 (English month names).
WEBLOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def _tokens(value: Column) -> Column:
    """Comma-separated tokens without the empty ones at the end.

    A line of commas only has none; an empty line has one, the empty text.
    """
    filled = F.rtrim(value, F.lit(","))
    return F.when((filled == "") & (value != ""), F.array().cast("array<string>")).otherwise(F.split(filled, ",", -1))


def parse_weblog(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with at least 17 comma-separated tokens, as 18 string columns.

    No quoting and no trimming; empty tokens at the end of a line don't count,
    and tokens past the seventeenth are ignored.
    """
    tokens = _tokens(F.col(value_col))
    staged = lines.select(tokens.alias("_t")).where(F.size("_t") >= MIN_TOKENS)
    return staged.select(*[F.col("_t")[i].alias(name) for name, i in WEBLOG_FIELDS])


def weblog_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with fewer than 17 tokens, counted as ``parse_weblog`` counts them, with that count."""
    counted = lines.select(F.col(value_col).alias("value"), F.size(_tokens(F.col(value_col))).alias("tokens"))
    return counted.where(F.col("tokens") < MIN_TOKENS).withColumn("tokens", F.col("tokens").cast("int"))


def request_time(dt: Column | str = "dt") -> Column:
    """The logged request time as a local timestamp without zone, null if unparsable.

    The zone column is ignored.  Parsing and the cast back to a zone-less
    timestamp use the same session zone, so the wall-clock time is kept.
    """
    c = F.col(dt) if isinstance(dt, str) else dt
    return F.try_to_timestamp(c, F.lit(WEBLOG_TIME_FORMAT)).cast("timestamp_ntz")


def status_code(statuscd: Column | str = "statuscd") -> Column:
    """The status text read as an integer; non-numeric text gives null."""
    c = F.col(statuscd) if isinstance(statuscd, str) else statuscd
    return c.try_cast("bigint")


def known_visitor(username: Column | str = "username") -> Column:
    """The username, or null for the anonymous '-'."""
    c = F.col(username) if isinstance(username, str) else username
    return F.when(c != "-", c)
