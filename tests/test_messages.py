"""Broker, profile, post and text queries against reference SQL and brute force."""

import datetime as dt
from collections import Counter

import pytest

from compare import data_dir
from lakeforge.operators.broker import BROKER_SCHEMA, decode_posts, is_json_object, profile_attributes
from lakeforge.plans import  profiles, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_words_bound(spark, scale):
    root = data_dir(scale)
    exact = {r.word: r["count"] for r in text.stream_word_count(spark, root).collect()}
    n = sum(exact.values())
    got = text.approx_top_words(spark, root).collect()
    assert len(got) == min(20, len(exact)) and len({r.word for r in got}) == len(got)
    for r in got:
        assert abs(r.est_count - exact[r.word]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > twentieth + 0.002 * n}
    assert must <= {r.word for r in got}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_words_bound(spark, scale):
    root = data_dir(scale)
    exact = text.vocabulary_folded(spark, root).count()
    approx = text.approx_distinct_words(spark, root).first().approx_terms
    assert abs(approx - exact) <= 0.05 * exact


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_value = {}
    for uuid, cell, email in rows:
        parent.setdefault(uuid, uuid)
        keys = []
        if cell is not None:
            c = "".join(ch for ch in cell if ch not in "()- ")
            if c:
                keys.append(("c", c))
        if email is not None:
            keys.append(("m", email.lower()))
        for k in keys:
            if k in by_value:
                union(uuid, by_value[k])
            else:
                by_value[k] = uuid
    groups = {u: find(u) for u in parent}
    sizes = Counter(groups.values())
    return {(u, g, sizes[g]) for u, g in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, scale):
    root = data_dir(scale)
    decoded = profiles.profile_decode(spark, root).where("uuid IS NOT NULL").select("uuid", "cell", "email")
    expected = _union_find_groups([tuple(r) for r in decoded.collect()])
    got = {tuple(r) for r in profiles.profile_identity_groups(spark, root).collect()}
    assert got == expected


def test_prior_max_across_small_slices(spark):
    from pyspark.sql import functions as F

    from lakeforge.operators.ranking import prior_max

    rows = [("t", 0, o, v) for o, v in enumerate([5, 3, 9, 1, 1, 12, 2, 0])]
    df = spark.createDataFrame(rows, "topic string, p int, o bigint, v int")
    got = prior_max(df, ["topic", "p"], F.floor(F.col("o") / 3), "o", "v", "prior")
    assert [r.prior for r in got.orderBy("o").collect()] == [None, 5, 5, 9, 9, 9, 12, 12]


def test_only_whole_json_objects_are_decodable(spark):
    # Broken messages made up for this test.
    whole = ['{"id":1}', ' {"id":1} ', "{}"]
    broken = ['{"id":1} x', '{"id":1}{"id":2}', "{'id':1}", '{"id":1}]', '{"id":1},"b":2', "[1]", '{"a":"x', "", None]
    rows = spark.createDataFrame([(v,) for v in whole + broken], "value string")
    assert [r[0] for r in rows.select(is_json_object()).collect()] == [True] * len(whole) + [False] * len(broken)


def test_values_of_the_wrong_json_type_are_null(spark):
    # Posts made up for this test.
    sent = [
        '{"text":5,"user":{"screen_name":"a"},"entities":{"hashtags":[{"text":"x"},7,{"text":8}],"urls":[]}}',
        '{"text":"ok","entities":{"hashtags":[{"text":"y"}]}}',
    ]
    rows = spark.createDataFrame([("posts", 0, i, None, None, v) for i, v in enumerate(sent)], BROKER_SCHEMA)
    found = {r.offset: (r.text, r.screen_name, r.hashtags, r.urls) for r in decode_posts(rows).collect()}
    assert found == {0: (None, "a", ["x", None, None], []), 1: ("ok", None, ["y"], None)}


def test_attributes_are_set_removed_and_left(spark):
    # Made-up profile messages for the test.
    def person(uuid='"u"', **fields):
        return "{" + ", ".join([f'"login": {{"uuid": {uuid}, "username": "n"}}', *[f'"{k}": {v}' for k, v in fields.items()]]) + "}"

    place = '{"city": "C", "state": "S", "coordinates": {"latitude": "1", "longitude": "2"}}'
    sent = [
        [person(cell='"1"', email='"e"', location=place)],
        [person(cell='""', email="null"), person(uuid='"v"', name='{"first": "A"}'), person(uuid="5", cell='"9"')],
        [person(email="7", location='{"city": null, "coordinates": null, "state": ["x"]}'), "3", "null"],
    ]
    start = dt.datetime(2026, 6, 1)
    rows = [("user_profiles", 0, i, start + dt.timedelta(hours=i), None, '{"results": [' + ", ".join(people) + "]}") for i, people in enumerate(sent)]
    # Delivered last, sent first: it must not bring anything back.
    rows.append(("user_profiles", 0, 9, start - dt.timedelta(hours=1), None, '{"results": [' + person(email='"old"', name='{"first": "B"}') + "]}"))
    rows.append(("user_profiles", 0, 10, start, None, '{"results": [' + person(uuid='"w"', location="null") + ']} trailing'))
    found = {r.uuid: (r.attributes, r.updates) for r in profile_attributes(spark.createDataFrame(rows, BROKER_SCHEMA)).collect()}
    assert found == {"u": ({"username": "n", "first": "B", "cell": "", "state": "S"}, 4), "v": ({"username": "n", "first": "A"}, 1)}
    gone = [("user_profiles", 0, 0, start, None, '{"results": [' + person(location=place) + ", " + person(location="null") + "]}")]
    assert profile_attributes(spark.createDataFrame(gone, BROKER_SCHEMA)).first().attributes == {"username": "n"}
