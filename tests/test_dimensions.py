"""Dimension merges: reference SQL, replay versus load-by-load, and hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck, rows_of_spark
from lakeforge.operators import scd
from lakeforge.operators.joins import not_in
from lakeforge.plans import dimensions as dims

CASES = [
    (dims.scd1_merge, dims.SCD1_MERGE_SQL),
    (dims.scd1_merge_distinct, dims.SCD1_MERGE_DISTINCT_SQL),
    (dims.scd1_rejects, dims.SCD1_REJECTS_SQL),
    (dims.scd2_append, dims.SCD2_APPEND_SQL),
    (dims.scd2_current_rows, dims.SCD2_CURRENT_ROWS_SQL),
    (dims.scd2_validity_ranges, dims.SCD2_VALIDITY_RANGES_SQL),
    (dims.scd1_merge_not_in, dims.SCD1_MERGE_NOT_IN_SQL),
    (dims.staging_load_summary, dims.STAGING_LOAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same(query(spark, root), duck(root), sql, query.__name__)


def _loads(df, col="load_no"):
    return sorted(r[0] for r in df.select(col).distinct().collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scd1_replay_equals_load_by_load(spark, scale):
    feed = spark.read.parquet(f"{data_dir(scale)}/quote_feed.parquet")
    cols = dims.QUOTE_COLUMNS
    history = feed.where("load_no = 0").select(*cols)
    distinct_target = spark.createDataFrame([], history.schema)
    distinct_target = scd.scd1_merge_distinct(distinct_target, history, "id")
    for n in _loads(feed)[1:]:
        delta = feed.where(F.col("load_no") == n).select(*cols)
        history = scd.scd1_merge(history, delta, ["id"])
        distinct_target = scd.scd1_merge_distinct(distinct_target, delta, "id")
    assert rows_of_spark(history) == rows_of_spark(scd.scd1_replay(feed, "id", "load_no"))
    assert rows_of_spark(distinct_target) == rows_of_spark(scd.scd1_replay_distinct(feed, "id", "load_no"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scd2_replay_equals_load_by_load(spark, scale):
    feed = spark.read.parquet(f"{data_dir(scale)}/dim_staging.parquet")
    target = spark.createDataFrame(
        [], "idColumn bigint, verColumn int, Column1 string, Column2 string, Column3 timestamp"
    )
    for n in _loads(feed):
        staging = feed.where(F.col("load_no") == n).drop("load_no")
        target = scd.scd2_append(target, staging, "idColumn", "verColumn", dims.DIM_ORDER,
                                 slice_col=F.to_date("Column3") if n % 2 else None)
    replay = scd.scd2_replay(feed, "idColumn", "verColumn", dims.DIM_ORDER, "load_no")
    assert rows_of_spark(target) == rows_of_spark(replay)


def test_scd2_versions_run_one_to_n(spark):
    out = dims.scd2_append(spark, data_dir("sf0.01")).where("idColumn IS NOT NULL")
    bad = out.groupBy("idColumn").agg(
        F.count(F.lit(1)).alias("n"), F.min("verColumn").alias("lo"), F.max("verColumn").alias("hi"),
        F.count_distinct("verColumn").alias("d"),
    ).where("lo <> 1 OR hi <> n OR d <> n")
    assert bad.count() == 0


QUOTE = "id int, v string"


def _df(spark, rows):
    return spark.createDataFrame(rows, QUOTE)


HISTORY = [(1, "a"), (2, "b"), (None, "n")]


@pytest.mark.parametrize(
    "delta,merge,merge_not_in",
    [
        ([(2, "B"), (3, "c")], [(1, "a"), (None, "n"), (2, "B"), (3, "c")], [(1, "a"), (2, "B"), (3, "c")]),
        ([(2, "B"), (2, "B")], [(1, "a"), (None, "n"), (2, "B"), (2, "B")], [(1, "a"), (2, "B")]),
        ([(2, "B"), (2, "C")], [(1, "a"), (None, "n"), (2, "B"), (2, "C")], [(1, "a"), (2, "B"), (2, "C")]),
        ([(None, "x")], [(1, "a"), (2, "b"), (None, "n"), (None, "x")], [(None, "x")]),
        ([], HISTORY, HISTORY),
    ],
)
def test_scd1_null_and_duplicate_rules(spark, delta, merge, merge_not_in):
    history, staged = _df(spark, HISTORY), _df(spark, delta)
    assert rows_of_spark(scd.scd1_merge(history, staged, ["id"])) == rows_of_spark(_df(spark, merge))
    # SQL NOT IN semantics, as an overwrite statement filtering with NOT IN computes them.
    with_not_in = not_in(history, staged, "id").unionByName(staged).distinct()
    assert rows_of_spark(with_not_in) == rows_of_spark(_df(spark, merge_not_in))


def test_scd1_merge_distinct_sets_null_ids_aside(spark):
    target = scd.scd1_merge_distinct(_df(spark, [(1, "a"), (2, "b")]), _df(spark, [(None, "x"), (2, "B")]), "id")
    assert rows_of_spark(target) == rows_of_spark(_df(spark, [(1, "a"), (2, "B")]))


def test_scd2_unchanged_row_still_gets_a_version(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k int, ver int, c string")
    staging = spark.createDataFrame([(1, "b"), (1, "c"), (2, "x")], "k int, c string")
    out = scd.scd2_append(target, staging, "k", "ver", ["c"])
    expected = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, "b"), (1, 3, "b"), (1, 4, "c"), (2, 1, "x")], "k int, ver int, c string"
    )
    assert rows_of_spark(out) == rows_of_spark(expected)


def test_load_summary_counts_null_equal_repeats(spark):
    feed = spark.createDataFrame(
        [(1, None, 0), (1, None, 0), (None, "a", 0), (None, "a", 0), (2, "b", 0)], "id int, v string, load_no int"
    )
    row = scd.load_summary(feed, "t", "id", "load_no").first()
    assert (row.rows, row.null_keys, row.distinct_keys, row.repeated_rows) == (5, 2, 2, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scd1_merge_is_idempotent(spark, scale):
    feed = spark.read.parquet(f"{data_dir(scale)}/quote_feed.parquet")
    history = feed.where("load_no = 0").select(*dims.QUOTE_COLUMNS)
    delta = feed.where("load_no = 1").select(*dims.QUOTE_COLUMNS)
    # Null-id delta rows replace nothing, so a second application adds them
    # again; the multiset merge is idempotent for deltas with keys only.
    keyed = delta.where("id IS NOT NULL")
    once = scd.scd1_merge(history, keyed, ["id"])
    assert rows_of_spark(scd.scd1_merge(once, keyed, ["id"])) == rows_of_spark(once)
    once = scd.scd1_merge(history, delta, ["id"])
    twice = scd.scd1_merge(once, delta, ["id"])
    assert twice.count() == once.count() + delta.where("id IS NULL").count()
    once_d = scd.scd1_merge_distinct(history.distinct(), delta, "id")
    assert rows_of_spark(scd.scd1_merge_distinct(once_d, delta, "id")) == rows_of_spark(once_d)


def test_multiset_and_set_merges_agree_on_clean_keys(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/quote_feed.parquet").select(*dims.QUOTE_COLUMNS, "load_no")
    # Keep one row per (load, id) with a non-null id: unique, non-null keys.
    clean = feed.where("id IS NOT NULL").dropDuplicates(["load_no", "id"])
    multiset = scd.scd1_replay(clean, "id", "load_no")
    as_set = scd.scd1_replay_distinct(clean, "id", "load_no")
    assert rows_of_spark(multiset) == rows_of_spark(as_set)


def test_validity_ranges_hold_one_row_per_moment(spark):
    # Version 3 carries an earlier change time than version 2; version 4 has none.
    rows = [(1, 1, 10), (1, 2, 30), (1, 3, 20), (1, 4, None), (2, 1, 5)]
    ranges = scd.validity_ranges(spark.createDataFrame(rows, "k int, v int, at int"), "k", "v", "at").collect()

    def valid(key, moment):
        return [r.v for r in ranges if r.k == key and r.valid_from is not None and r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to)]

    assert [valid(1, t) for t in (9, 10, 19, 20, 29, 30, 99)] == [[], [1], [1], [3], [3], [3], [3]]
    assert valid(2, 5) == [1]
    assert sorted((r.k, r.v) for r in ranges if r.is_current) == [(1, 4), (2, 1)]


def test_replay_of_not_in_merges_equals_load_by_load(spark):
    rows = [(1, "a", 0), (None, "n", 0), (1, "b", 1), (2, "c", 1), (None, "m", 2), (3, "d", 2), (3, "d", 2), (3, "e", 3), (4, "f", 3)]
    for loads in range(1, 5):
        feed = spark.createDataFrame([r for r in rows if r[2] < loads], "id int, v string, load int")
        target = feed.where("load = 0").select("id", "v").distinct()
        for n in range(1, loads):
            staged = feed.where(F.col("load") == n).select("id", "v")
            target = not_in(target, staged, "id").unionByName(staged).distinct()
        assert rows_of_spark(scd.scd1_replay_not_in(feed, "id", "load")) == rows_of_spark(target)
