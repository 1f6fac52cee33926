"""The profile known at the moment of each web request, kept right while log and profiles stream in.

Both streams run in one query, so one checkpoint holds the position in each.
Every batch stores its events, then answers for the moments it touches: those
of its own requests, and those of earlier requests that come after a profile
that has only now arrived. The newest answer for a moment holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.functions.strings import key_prefix, strip_phone
from lakeforge.operators.broker import PROFILE_TOPIC, decode_profiles
from lakeforge.operators.enrich import CUSTOMER_KEY_LENGTH
from lakeforge.operators.weblog import WEBLOG_TIME_FORMAT, parse_weblog
from lakeforge.plans.profiles import DECODED_WITH_TS_SQL
from lakeforge.plans.weblog import WEBLOG_PARSE_SQL
from lakeforge.session import scratch_path
from lakeforge.sources.files import path_exists
from lakeforge.sources.sinks import read_batches, write_batch
from lakeforge.sources.streams import file_records, line_files
from lakeforge.sources.tables import read_table
from lakeforge.streaming.runner import run_per_batch, run_to_completion

# ``profile`` is null for a request, ``page`` and ``statuscd`` are null for a profile.
# Its fields are in the order that tells which of two profiles is the later one.
PROFILE = "struct<ts:timestamp_ntz,partition:int,offset:bigint,elem:int,uuid:string,first:string,uscity:string>"

ANSWERED = (
    "username string, visit_time timestamp_ntz, page string, statuscd string, uuid string, first string, uscity string, profile_ts timestamp_ntz, people bigint"
)


def utc_time(dt: Column, tz: Column) -> Column:
    """A logged time with its offset as a UTC timestamp without zone, null if either doesn't parse."""
    moment = F.try_to_timestamp(F.concat_ws(" ", dt, tz), F.lit(f"{WEBLOG_TIME_FORMAT} Z"))
    since_1970 = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(moment).cast("decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_1970


def visit_events(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Requests of shop customers and the profiles that can match them, as one stream (or table) of events by username."""
    shop_customer = rf"\A[0-9]{{{CUSTOMER_KEY_LENGTH}}}\z"
    visits = parse_weblog(lines).where(F.col("username").rlike(shop_customer)).select(
        "username", utc_time(F.col("dt"), F.col("tz")).alias("at"), "page", "statuscd", F.lit(None).cast(PROFILE).alias("profile")
    )
    profiles = decode_profiles(records).where(F.col("uuid").isNotNull()).select(
        key_prefix(strip_phone("cell"), CUSTOMER_KEY_LENGTH).alias("username"),
        F.col("ts").alias("at"),
        F.lit(None).cast("string").alias("page"),
        F.lit(None).cast("string").alias("statuscd"),
        F.struct("ts", "partition", "offset", "elem", "uuid", "first", "uscity").cast(PROFILE).alias("profile"),
    ).where(F.col("username").rlike(shop_customer))
    return visits.unionByName(profiles).where(F.col("at").isNotNull())


def known_at(moments: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each ``(username, at)``: the latest profile up to then and the number of different people until then.

    Both are running values over a username's timeline. They are built per day
    and carried from day to day by one row a day, so a username with very many
    events is spread over many tasks.
    """
    nothing = F.lit(None).cast(PROFILE)
    met = profiles.groupBy("username", "profile.uuid").agg(F.min("at").alias("at"))
    timeline = (
        moments.select("username", "at", nothing.alias("profile"), F.lit(0).alias("met"), F.lit(True).alias("asked"))
        .unionByName(profiles.select("username", "at", "profile", F.lit(0).alias("met"), F.lit(False).alias("asked")))
        .unionByName(met.select("username", "at", nothing.alias("profile"), F.lit(1).alias("met"), F.lit(False).alias("asked")))
        .withColumn("day", F.to_date("at"))
    )
    # Events of the same moment count, whatever their order.
    until = Window.partitionBy("username", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    today = timeline.select("username", "day", "at", "asked", F.max("profile").over(until).alias("profile"), F.sum("met").over(until).alias("met"))
    days = timeline.groupBy("username", "day").agg(F.max("profile").alias("profile"), F.sum("met").alias("met"))
    earlier = Window.partitionBy("username").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("username", "day", F.max("profile").over(earlier).alias("_profile"), F.sum("met").over(earlier).alias("_met"))
    return today.where("asked").join(before, ["username", "day"]).select(
        "username", "at", F.coalesce("profile", "_profile").alias("profile"), (F.col("met") + F.coalesce("_met", F.lit(0))).alias("people")
    )


def answer_batch(batch: DataFrame, batch_id: int, output_path: str) -> None:
    """Store a batch's events and the answers for all moments that they touch; a replay replaces both."""
    write_batch(batch, f"{output_path}/events", batch_id)
    events = read_batches(batch.sparkSession, f"{output_path}/events").where(F.col("batch_id") <= batch_id)
    changed = batch.groupBy("username").agg(F.min("profile.ts").alias("since"))
    touched = events.join(changed, "username")
    asked = touched.where(F.col("profile").isNull() & ((F.col("batch_id") == batch_id) | (F.col("at") >= F.col("since"))))
    answers = known_at(asked.select("username", "at").distinct(), touched.where(F.col("profile").isNotNull()))
    write_batch(answers, f"{output_path}/answers", batch_id)


def visit_profile_job(lines: DataFrame, records: DataFrame, output_path: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Answer for the requests in a stream of log lines from a stream of broker records."""
    return run_per_batch(visit_events(lines, records), lambda batch, n: answer_batch(batch, n, output_path), checkpoint, interval)


def answered_visits(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per request with the newest answer for its moment; none before the first batch with an event."""
    if not path_exists(spark, f"{output_path}/answers"):
        return spark.createDataFrame([], ANSWERED)
    visits = read_batches(spark, f"{output_path}/events").where(F.col("profile").isNull())
    newest = F.max(F.struct("batch_id", "profile", "people")).alias("answer")
    answers = read_batches(spark, f"{output_path}/answers").groupBy("username", "at").agg(newest)
    return visits.join(answers, ["username", "at"]).select(
        "username", F.col("at").alias("visit_time"), "page", "statuscd",
        *[F.col(f"answer.profile.{c}").alias(c) for c in ("uuid", "first", "uscity")],
        F.col("answer.profile.ts").alias("profile_ts"),
        F.col("answer.people").alias("people"),
    )


def visit_profiles(spark: SparkSession, root: str, triggers: int = 3) -> DataFrame:
    """Each web request of a shop customer with the profile known at that moment, from log and broker extract read as streams.

    Both extracts are landed by Spark in a fresh folder and replayed from
    there in about ``triggers`` micro-batches.
    """
    files = max(triggers, int(spark.conf.get("spark.sql.shuffle.partitions")))
    work = scratch_path(spark, "visit-profiles")
    read_table(spark, root, "weblog_lines").repartition(files).write.parquet(f"{work}/log")
    read_table(spark, root, "broker_records").where(F.col("topic") == PROFILE_TOPIC).repartition(files).write.parquet(f"{work}/broker")
    per_trigger = -(-files // triggers)
    lines, records = line_files(spark, f"{work}/log", "parquet", per_trigger), file_records(spark, f"{work}/broker", per_trigger)
    run_to_completion(visit_profile_job(lines, records, f"{work}/out", f"{work}/checkpoint"))
    return answered_visits(spark, f"{work}/out")


# Reference SQL for DuckDB over the same tables.

VISIT_PROFILES_SQL = f"""
WITH v AS (SELECT username, CAST(try_strptime(dt || ' ' || tz, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS visit_time, page, statuscd
           FROM ({WEBLOG_PARSE_SQL}) WHERE regexp_full_match(username, '[0-9]{{5}}')),
n AS (SELECT row_number() OVER () AS n, * FROM v WHERE visit_time IS NOT NULL),
p AS (SELECT *, left(regexp_replace(cell, '[()-]', '', 'g'), 5) AS k FROM ({DECODED_WITH_TS_SQL}) WHERE uuid IS NOT NULL),
j AS (SELECT n.*, p.* EXCLUDE page, row_number() OVER (PARTITION BY n ORDER BY ts DESC, "partition" DESC, "offset" DESC, elem DESC) AS r
      FROM n LEFT JOIN p ON k = n.username AND ts <= visit_time),
c AS (SELECT n, count(DISTINCT uuid) AS people FROM j GROUP BY n)
SELECT j.username, visit_time, page, statuscd, uuid, first, uscity, ts AS profile_ts, people FROM j JOIN c USING (n) WHERE r = 1
"""
