"""Stream jobs on replayed files: batches, restarts, replays and final results."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from lakeforge.operators.broker import BROKER_COLUMNS, BROKER_SCHEMA, decode_profiles
from lakeforge.operators.enrich import index_documents, join_visits, number_gathered_visits, number_ordered_visits, number_visits, order_log
from lakeforge.operators.text import word_count
from lakeforge.operators.weblog import parse_weblog
from lakeforge.streaming import offset_batches


def _split_records(spark, root, target, parts=3):
    """Broker records written as ``parts`` files, one per trigger."""
    records = spark.read.parquet(f"{root}/broker_records.parquet").select(*BROKER_COLUMNS)
    for i in range(parts):
        records.where(F.col("offset") % parts == i).coalesce(1).write.parquet(f"{target}/part{i}")
    return [f"{target}/part{i}" for i in range(parts)]


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("staged"))
    root = data_dir("sf0.01")
    dirs = _split_records(spark, root, base)
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    return root, dirs, incoming


def _land(src_dir, incoming, name):
    """Hard-link one prepared file into the watched folder, so it appears whole."""
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    os.link(os.path.join(src_dir, files[0]), os.path.join(incoming, f"{name}.parquet"))


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def session_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gathered_visits_are_numbered_without_another_shuffle(spark):
    # Made-up people and visits: ann is sent twice in batch 0 and once in batch 1, bob never visits.
    people = [(0, "ann", "(123)-456"), (1, "ann", "(123)-456"), (2, "bob", "(999)-999"), (20, "ann", "(123)-456"), (21, None, "(123)-456")]
    messages = [
        ("user_profiles", 0, offset, dt.datetime(2026, 6, 1), None, json.dumps({"results": [{"cell": cell, "login": {"username": name}}], "info": {"page": 1}}))
        for offset, name, cell in people
    ]
    lines = [(f"12345,10.0.0.1,{day:02}/Jun/2026:0{hour}:00:00,{day:02},Jun,06,2026,0{hour},00,00,+0200,GET,/p,1,/p/1.html,-,200",) for day in (1, 2) for hour in (5, 3, 3)]
    profiles_in_batches = decode_profiles(spark.createDataFrame(messages, BROKER_SCHEMA)).withColumn("batch", offset_batches.offset_batch(20))
    countries = spark.createDataFrame([("Nali", "Vibuland")], "city string, country string")
    status = spark.createDataFrame([(200, "Success", "OK")], "cd long, category string, desc string")
    joined = join_visits(profiles_in_batches, countries, parse_weblog(spark.createDataFrame(lines, "value string")), status, carry=["batch"], gather=True)
    numbered = number_gathered_visits(joined, ["batch"])

    def shuffles(frame):
        return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles(numbered) == shuffles(joined)
    assert rows_of_spark(numbered) == rows_of_spark(number_visits(joined, within=["batch"]))
    last = {(row.batch, row.username): row.last for row in numbered.groupBy("batch", "username").agg(F.max("version").alias("last")).collect()}
    assert last == {(0, "ann"): 12, (0, "bob"): 1, (1, "ann"): 6, (1, None): 6}


def test_visits_are_numbered_by_their_places_without_shuffling_them(spark):
    # Made-up people: ann is sent three times, twice alike; cem's cell number changes; two have no name, eve no cell number.
    people = [("ann", "(123)-456", 30), ("ann", "(123)-456", 30), ("ann", "(123)-456", 31), ("bob", "(999)-999", 1),
              ("cem", "(123)-456", 5), ("cem", "(777)-77", 5), (None, "(123)-456", 6), (None, None, 7), ("eve", None, 8), ("eve", None, 8)]
    messages = [
        ("user_profiles", 0, i, dt.datetime(2026, 6, 1), None,
         json.dumps({"results": [{"cell": cell, "login": {"username": name}, "dob": {"age": age}, "location": {"city": "Nali"}}], "info": {"page": 1}}))
        for i, (name, cell, age) in enumerate(people)
    ]
    # Made-up visits: several within one second, two of them alike, and statuses that are listed twice or not at all.
    lines = [
        (f"{name},10.0.0.{ip},{day:02}/Jun/2026:0{hour}:00:00,{day:02},Jun,06,2026,0{hour},00,00,+0200,GET,/p,1,/p/1.html,-,{code}",)
        for name in ("12345", "77777") for day in (1, 2) for hour in (5, 3) for ip, code in ((2, 200), (1, 404), (1, 404), (3, 999))
    ]
    found = decode_profiles(spark.createDataFrame(messages, BROKER_SCHEMA))
    log = parse_weblog(spark.createDataFrame(lines, "value string"))
    countries = spark.createDataFrame([("Nali", "Vibuland"), ("nali", "Otherland")], "city string, country string")
    status = spark.createDataFrame([(200, "Success", "OK"), (404, "Error", "Gone"), (404, "Error", "Absent")], "cd long, category string, desc string")
    expected = number_visits(join_visits(found, countries, log, status))
    joined = join_visits(found, countries, order_log(log.repartition(4, "username"), status), None)
    numbered = number_ordered_visits(joined)
    assert expected.where("username = 'ann'").count() == 3 * 2 * 4 * 6
    assert rows_of_spark(numbered.drop("_last_message", "_last_visit")) == rows_of_spark(expected)
    latest = numbered.where("_last_message and _last_visit")
    assert latest.where("username = 'ann'").count() == 4
    assert rows_of_spark(index_documents(latest)) == rows_of_spark(index_documents(expected))
    # Only usernames with several visitor names have their visits shuffled.
    plain = joined.where("_one_key")._jdf.queryExecution().optimizedPlan().toString()
    assert plain.index("Join LeftOuter, (_visit_key") < plain.index("Window")
