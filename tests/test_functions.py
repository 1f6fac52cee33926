"""Scalar functions, tokenisers and small operators on hand-made rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.graph import component_labels
from lakeforge.sources.jdbc import quoted_column
from lakeforge.functions.maps import map_get, map_put, map_remove
from lakeforge.functions.strings import (
    digits_to_long,
    full_name,
    key_prefix,
    mask_leading,
    mask_positions,
    space_tokens,
    strip_phone,
    url_host,
)
from lakeforge.operators import text as text_ops
from lakeforge.operators.broker import is_json_object
from lakeforge.operators.ranking import running_sum, top_k_per_group


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,tokens",
    [("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), ("   ", []), (None, None), ("a\tb", ["a\tb"])],
)
def test_space_tokens_follow_jvm_split(spark, text, tokens):
    assert _one(spark, space_tokens, text) == tokens


def test_phone_prefix_and_number(spark):
    assert _one(spark, lambda c: key_prefix(strip_phone(c)), "(012)-345-6789") == "01234"
    assert _one(spark, lambda c: key_prefix(strip_phone(c)), "(01) 234") == "01 23"
    assert _one(spark, digits_to_long, "(1) 22") is None
    assert _one(spark, digits_to_long, "2816991492") == 2816991492
    assert _one(spark, digits_to_long, " 12") is None


def test_amount_truncates_toward_zero(spark):
    df = spark.createDataFrame([("12.99",), ("-12.99",)], "a string").select(
        F.col("a").cast("decimal(12,2)").try_cast("int").alias("r")
    )
    assert [r.r for r in df.collect()] == [12, -12]


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None)], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["Ann Lee", None]


@pytest.mark.parametrize("value,masked", [("abcdefg", "****efg"), ("ab", "**"), (None, None), ("", "")])
def test_mask_positions(spark, value, masked):
    assert _one(spark, lambda c: mask_positions(c, 0, 4), value) == masked
    assert _one(spark, lambda c: mask_leading(c, 4), value) == masked


def test_mask_counts_code_points(spark):
    # Made-up address for the test, with a two-byte letter and an emoji.
    assert _one(spark, lambda c: mask_leading(c, 5), "ßé😀xyz@test") == "*****z@test"


def test_url_host(spark):
    assert _one(spark, url_host, "https://WWW.River.test/a?b") == "www.river.test"
    assert _one(spark, url_host, "http://x.test?q=1") == "x.test"


@pytest.mark.parametrize(
    "value,ok",
    [('{"a": 1}', True), ('{"a": 1', False), ("[1]", False), ("null", False), (None, False), ("", False)],
)
def test_json_object_test(spark, value, ok):
    assert _one(spark, is_json_object, value) is ok


def test_term_frequencies_of_sample_sentence(spark):
    df = spark.createDataFrame([(1, "Rain fell, rain, wind. Wind! hail")], "d int, t string")
    got = {r.term: r["count"] for r in text_ops.term_frequencies(df, "t", ["d"]).collect()}
    assert got == {"rain": 2, "fell": 1, "wind": 2, "hail": 1}


def test_vocabulary_folded_and_case_sensitive(spark):
    df = spark.createDataFrame([("Oslo, oslo. Bergen! and And",)], "t string")
    folded = {r.term for r in text_ops.vocabulary(df, "t", fold_case=True).collect()}
    kept = {r.term for r in text_ops.vocabulary(df, "t", fold_case=False).collect()}
    assert folded == {"oslo", "bergen", "and"}
    assert kept == {"Oslo", "oslo", "Bergen", "and", "And"}


def test_longest_word_first_wins_ties(spark):
    df = spark.createDataFrame([("an eight count eleven eleven",), ("",), ("   ",), (None,)], "value string")
    got = [(r.longest, r.position, r.length) for r in text_ops.longest_word(df).collect()]
    assert got == [("eleven", 3, 6), ("", 0, 0), (None, None, None), (None, None, None)]


def test_set_algebra_on_arrays(spark):
    df = spark.createDataFrame([([8, 4, 4, 9], [4, 70], [9, 11], [8, 12])], "a array<int>, b array<int>, c array<int>, d array<int>")
    r = df.select(
        F.array_sort(F.array_union("a", "b")).alias("u"),
        F.array_except("a", "c").alias("m"),
        F.array_sort(F.array_intersect("a", "d")).alias("i"),
        F.size(F.array_distinct("a")).alias("n"),
    ).first()
    assert (r.u, r.m, r.i, r.n) == ([4, 8, 9, 70], [8, 4], [8], 3)


def test_map_helpers(spark):
    df = spark.createDataFrame([({"red": 5, "blue": 0},)], "m map<string,int>")
    r = df.select(
        map_put("m", {"teal": 7, "red": 6}).alias("put"),
        map_remove("m", ["red", "x"]).alias("rm"),
        map_get("m", "blue", 3).alias("hit"),
        map_get("m", "zz", 0).alias("miss"),
    ).first()
    assert r.put == {"red": 6, "blue": 0, "teal": 7} and r.rm == {"blue": 0} and (r.hit, r.miss) == (0, 0)


def test_top_k_per_group_with_one_hot_group(spark):
    rows = [("hot", i, i % 7) for i in range(500)] + [("cold", i, i) for i in range(2)]
    df = spark.createDataFrame(rows, "g string, id int, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], 3, ["id"], salt_buckets=8)
    ranked = sorted((r.g, r.rank, r.id) for r in got.collect())
    assert ranked == [("cold", 1, 1), ("cold", 2, 0), ("hot", 1, 6), ("hot", 2, 13), ("hot", 3, 20)]


def test_running_sum_spans_slices(spark):
    rows = [(1, d, c, float(v)) for d, c, v in [(1, "b", 2), (1, "a", 1), (2, "a", 4), (3, "z", 8)]] + [(2, 1, "a", 5.0)]
    df = spark.createDataFrame(rows, "k int, day int, c string, v double")
    got = running_sum(df, ["k"], "day", [F.col("c")], "v", "total")
    assert sorted((r.k, r.day, r.c, r.total) for r in got.collect()) == [
        (1, 1, "a", 1.0), (1, 1, "b", 3.0), (1, 2, "a", 7.0), (1, 3, "z", 15.0), (2, 1, "a", 5.0),
    ]


def test_sessions_stitch_across_day_boundaries(spark):
    import datetime as dt

    from lakeforge.operators.sessions import sessionize

    t = dt.datetime
    rows = [
        ("u", t(2026, 6, 1, 23, 50)), ("u", t(2026, 6, 2, 0, 10)), ("u", t(2026, 6, 2, 0, 39)),
        ("u", t(2026, 6, 2, 1, 20)), ("u", t(2026, 6, 3, 0, 0)), ("v", t(2026, 6, 1, 10, 0)),
    ]
    df = spark.createDataFrame(rows, "user string, t timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, "user", "t", 1800).collect())
    assert got == [
        ("u", t(2026, 6, 1, 23, 50), t(2026, 6, 2, 0, 39), 3),
        ("u", t(2026, 6, 2, 1, 20), t(2026, 6, 2, 1, 20), 1),
        ("u", t(2026, 6, 3, 0, 0), t(2026, 6, 3, 0, 0), 1),
        ("v", t(2026, 6, 1, 10, 0), t(2026, 6, 1, 10, 0), 1),
    ]


def test_long_chains_form_one_component(spark):
    order = [(i * 37) % 101 for i in range(101)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 500), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in component_labels(edges).collect()}
    assert found == {**dict.fromkeys(range(101), 0), 500: 500}


def test_identifiers_are_quoted_as_the_database_does(spark):
    assert quoted_column(spark, "jdbc:mysql://h/shop", "orderNumber") == "`orderNumber`"
    assert quoted_column(spark, "jdbc:postgresql://h/shop", "orderNumber") == '"orderNumber"'
