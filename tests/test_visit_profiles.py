"""Visits with the profile known at their moment, over streams that arrive in any order."""

import datetime as dt
import json

import pytest

from compare import assert_same, data_dir, duck
from lakeforge.operators.broker import BROKER_SCHEMA
from lakeforge.streaming.visit_profiles import VISIT_PROFILES_SQL, visit_profiles


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(visit_profiles(spark, root), duck(root), VISIT_PROFILES_SQL, "visit_profiles")


# Made-up log lines and profiles for the tests.
def _lines(spark, path, *visits):
    rows = [(f"{user},1.1.1.1,{time},1,Jun,6,2026,0,0,0,{tz},GET,{page},i,/{page},r,200",) for user, time, tz, page in visits]
    spark.createDataFrame(rows, "value string").coalesce(1).write.mode("append").parquet(path)


def _profiles(spark, path, *sent):
    rows = [
        ("user_profiles", 0, offset, ts, None, json.dumps({"results": [{"login": {"uuid": uuid}, "cell": cell, "name": {"first": uuid.upper()}}]}))
        for offset, ts, uuid, cell in sent
    ]
    spark.createDataFrame(rows, BROKER_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_no_events(spark, scratch):
    _lines(spark, f"{scratch}/weblog_lines.parquet")
    _profiles(spark, f"{scratch}/broker_records.parquet")
    assert visit_profiles(spark, scratch).count() == 0
