"""Profile enrichment in fixed batches of broker offsets.

A record's batch follows from its offset alone, so a batch holds the same
records whenever and however often it runs. Each batch numbers its own visits
and owns one output folder, which a replay replaces. One run may take any
number of whole batches at once: they share the joins and stay apart only
where visits are numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.operators.broker import PROFILE_TOPIC, decode_profiles, quarantine
from lakeforge.operators.enrich import ENRICHED_COLUMNS, join_visits, number_gathered_visits
from lakeforge.operators.weblog import parse_weblog
from lakeforge.session import scratch_path
from lakeforge.sources.files import path_exists
from lakeforge.sources.sinks import write_partitions
from lakeforge.sources.streams import file_records
from lakeforge.sources.tables import read_table
from lakeforge.streaming.jobs import ProfileLookups, table_lookups
from lakeforge.streaming.runner import run_per_batch, run_to_completion


def offset_batch(size: int):
    """The number of the batch that a record's offset falls into."""
    return F.floor(F.col("offset") / size).cast("bigint")


def enrich_offset_batches(records: DataFrame, lookups: ProfileLookups, output_path: str, rejects_path: str, size: int) -> None:
    """Enrich whole batches of profile records and replace their folders; undecodable records go to the rejects."""
    write_partitions(quarantine(records, (PROFILE_TOPIC,)).withColumn("batch", offset_batch(size)), rejects_path, "batch")
    profiles = decode_profiles(records).withColumn("batch", offset_batch(size))
    joined = join_visits(profiles, lookups.country(), parse_weblog(lookups.weblog_lines()), lookups.status(), carry=["batch"], gather=True)
    write_partitions(number_gathered_visits(joined, ["batch"]), output_path, "batch", gathered=True)


def offset_batch_job(
    records: DataFrame,
    lookups: ProfileLookups,
    output_path: str,
    rejects_path: str,
    checkpoint: str,
    size: int,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``enrich_offset_batches`` on a stream whose every trigger delivers whole batches.

    Files landed by ``land_offset_batches`` do. For a broker, run
    ``enrich_offset_batches`` on ``kafka_offsets`` with the batch's limits.
    """
    profiles_only = records.where(F.col("topic") == PROFILE_TOPIC)
    return run_per_batch(profiles_only, lambda batch, _: enrich_offset_batches(batch, lookups, output_path, rejects_path, size), checkpoint, interval)


def land_offset_batches(records: DataFrame, path: str, size: int, files: int) -> None:
    """Write records to ``files`` files at most, none of which shares a batch with another."""
    records.repartition(files, offset_batch(size)).write.parquet(path)


def enriched_batches(spark: SparkSession, output_path: str) -> DataFrame:
    """The enriched rows of all batches that have run."""
    empty = spark.createDataFrame([], "batch long, custid string, version int, page long, cell string, first string, age long, email string, coordinates string, "
                                  "uscity string, country string, state string, username string, countrycd string, ip string, dt string, fulldt string, "
                                  "verb string, weblog_page string, statuscd string, category string, desc string, custtype string")
    if not path_exists(spark, output_path):
        return empty
    return spark.read.schema(empty.schema).parquet(output_path).select("batch", *ENRICHED_COLUMNS)


def enrich_profiles_per_batch(spark: SparkSession, root: str, size: int = 50, triggers: int = 3) -> DataFrame:
    """All profile messages enriched as a stream delivers them: visits are numbered anew in every batch of ``size`` offsets.

    The records of the broker extract are landed by Spark in a fresh folder
    and replayed from there in about ``triggers`` micro-batches.
    """
    files = max(triggers, int(spark.conf.get("spark.sql.shuffle.partitions")))
    work = scratch_path(spark, "offset-batches")
    land_offset_batches(read_table(spark, root, "broker_records").where(F.col("topic") == PROFILE_TOPIC), f"{work}/landing", size, files)
    stream = file_records(spark, f"{work}/landing", -(-files // triggers))
    run_to_completion(offset_batch_job(stream, table_lookups(spark, root), f"{work}/enriched", f"{work}/rejects", f"{work}/checkpoint", size))
    return enriched_batches(spark, f"{work}/enriched")
