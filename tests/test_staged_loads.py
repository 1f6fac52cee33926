"""Staged type-1 loads: reports, rejects, published changes, and loads that fail midway."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck, rows_of_spark
from lakeforge.operators import scd
from lakeforge.plans import dimensions, staged_loads
from lakeforge.sources.sinks import read_batches

SCHEMA = "id long, v string"


def _run(spark, scratch, rows, load_no, name="lf_staged"):
    extract = spark.createDataFrame(rows, SCHEMA)
    return staged_loads.staged_load_job(spark, extract, load_no, name, "d", scratch, f"{scratch}/rejects", f"{scratch}/changes")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(staged_loads.scd1_staged_load(spark, root), duck(root), staged_loads.SCD1_STAGED_LOAD_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_feed_matches_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same(dimensions.dimension_change_feed(spark, root), duck(root), dimensions.DIMENSION_CHANGE_FEED_SQL)


def test_loads_by_hand(spark, scratch):
    assert _run(spark, scratch, [(1, "a"), (1, "a"), (2, "b"), (None, "x")], 0) == (0, 4, 1, 2, 0, 2)
    assert _run(spark, scratch, [(2, "b"), (2, "B"), (3, None)], 1) == (1, 3, 0, 1, 1, 4)
    assert _rows(spark.table("lf_staged.d").where("v is not null")) == [(1, "a"), (2, "B"), (2, "b")]
    assert _rows(spark.table("lf_staged.d_staging").where("v is not null")) == [(2, "B"), (2, "b")]
    assert _rows(read_batches(spark, f"{scratch}/rejects").select("v")) == [("x",)]
    changes = read_batches(spark, f"{scratch}/changes").select("batch_id", "change", "id", F.coalesce("v", F.lit("-")))
    assert _rows(changes) == [(0, "insert", 1, "a"), (0, "insert", 2, "b"), (1, "insert", 2, "B"), (1, "insert", 3, "-")]
    # The same load again changes nothing, and what it published stays.
    assert _run(spark, scratch, [(2, "b"), (2, "B"), (3, None)], 1) == (1, 3, 0, 0, 2, 4)
    assert read_batches(spark, f"{scratch}/changes").count() == 4


def test_load_that_fails_midway_leaves_the_final_table(spark, scratch, monkeypatch):
    _run(spark, scratch, [(1, "a")], 0, "lf_failing")
    merge = scd.scd1_merge_distinct
    monkeypatch.setattr(scd, "scd1_merge_distinct", lambda *a: merge(*a).withColumn("v", F.assert_true(F.col("id") < 2).cast("string")))
    with pytest.raises(Exception):
        _run(spark, scratch, [(2, "b")], 1, "lf_failing")
    assert _rows(spark.table("lf_failing.d")) == [(1, "a")]
    assert sorted(os.listdir(f"{scratch}/changes")) == ["batch_id=0"]
    monkeypatch.setattr(scd, "scd1_merge_distinct", merge)
    assert _run(spark, scratch, [(2, "b")], 1, "lf_failing") == (1, 1, 0, 1, 0, 2)


def test_published_changes_rebuild_the_dimension(spark):
    root = data_dir("odd")
    copy = set()
    for row in sorted(dimensions.dimension_change_feed(spark, root).collect(), key=lambda r: (r.load_no, r.change)):
        values = tuple(row)[2:]
        (copy.discard if row.change == "delete" else copy.add)(values)
    assert len(copy) == dimensions.scd1_merge_distinct(spark, root).count()
    assert copy == {tuple(r) for r in dimensions.scd1_merge_distinct(spark, root).collect()}
    assert rows_of_spark(dimensions.scd1_merge_distinct(spark, root))
