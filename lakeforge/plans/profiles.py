"""Profile queries: decode, deduplicate, mask, link identities, enrich, index.

Profiles arrive as JSON messages of the ``user_profiles`` topic in
``broker_records``; the lookups are ``city_country``, ``weblog_lines`` and
``http_status`` in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.strings import mask_leading
from lakeforge.operators.anonymity import published_groups
from lakeforge.operators.broker import PROFILE_ATTRIBUTES, PROFILE_COLUMNS, decode_profiles, profile_attributes
from lakeforge.operators.enrich import index_documents, join_visits, mask_documents, number_visits
from lakeforge.operators.graph import connected_components
from lakeforge.operators.weblog import parse_weblog
from lakeforge.session import checkpoint_root
from lakeforge.sources.tables import read_table


def _decoded(spark, root) -> DataFrame:
    return decode_profiles(read_table(spark, root, "broker_records"))


def profile_decode(spark: SparkSession, root: str) -> DataFrame:
    """One row per profile of every decodable profile message."""
    return _decoded(spark, root).select(*PROFILE_COLUMNS)


def unique_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per person id: details from its first sighting and its sightings."""
    rows = _decoded(spark, root).where(F.col("uuid").isNotNull())
    first = F.min(F.struct("ts", "partition", "offset", "elem", "username", "cell", "email")).alias("f")
    grouped = rows.groupBy("uuid").agg(first, F.count(F.lit(1)).alias("sightings"))
    return grouped.select(
        "uuid",
        F.col("f.username").alias("username"),
        F.col("f.cell").alias("cell"),
        F.col("f.email").alias("email"),
        F.col("f.ts").alias("first_ts"),
        "sightings",
    )


def masked_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles with the first four cell and first five e-mail characters masked."""
    return _decoded(spark, root).select(
        "partition", "offset", "elem", "username",
        mask_leading("cell", 4).alias("cell"),
        mask_leading("email", 5).alias("email"),
    )


def profile_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Profile ids grouped into persons by shared cell number or e-mail address.

    Cells compare after removing '(', ')', '-' and spaces (empty results do
    not link); e-mails compare lower-cased.  Ids sharing a value are linked
    through that value (see ``operators.graph``), never pairwise.
    """
    rows = _decoded(spark, root).where(F.col("uuid").isNotNull())
    cell = F.regexp_replace("cell", r"[()\- ]", "")
    links = (
        rows.select("uuid", F.concat(F.lit("c:"), cell).alias("value")).where(cell != "")
        .unionByName(
            rows.where(F.col("email").isNotNull()).select(
                "uuid", F.concat(F.lit("m:"), F.lower("email")).alias("value")
            )
        )
    )
    groups = connected_components(links, "uuid", "value")
    nodes = rows.select("uuid").distinct()
    labelled = nodes.join(groups, "uuid", "left").select(
        "uuid", F.coalesce("component", "uuid").alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("uuid", "group_id", "group_size")


def enrich_profiles(spark: SparkSession, root: str) -> DataFrame:
    """All profile messages taken as one batch, enriched and visit-numbered."""
    joined = join_visits(
        _decoded(spark, root),
        read_table(spark, root, "city_country"),
        parse_weblog(read_table(spark, root, "weblog_lines")),
        read_table(spark, root, "http_status"),
    )
    checkpoint_root(spark)
    return number_visits(joined.checkpoint())


def profile_index_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents the profile index holds after enrichment (highest version per id)."""
    return index_documents(enrich_profiles(spark, root))


def masked_profile_index(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the profile index as published: cell numbers and e-mail addresses masked."""
    return mask_documents(profile_index_docs(spark, root))


def profile_attribute_store(spark: SparkSession, root: str) -> DataFrame:
    """One attribute map per person, kept up to date by every profile message."""
    return profile_attributes(read_table(spark, root, "broker_records"))


def anonymous_profiles(spark: SparkSession, root: str, at_least: int = 5) -> DataFrame:
    """Where profiled people live and their age in decades, in groups of at least ``at_least`` people.

    A person counts once, as first seen. People in smaller groups are counted
    without their city, then without their state, then without their age.
    """
    seen = _decoded(spark, root).where(F.col("uuid").isNotNull())
    first = F.min(F.struct("ts", "partition", "offset", "elem", "country", "state", "uscity", "age")).alias("f")
    people = seen.groupBy("uuid").agg(first).select(
        "f.country", "f.state", F.upper("f.uscity").alias("uscity"), (F.col("f.age") - F.pmod("f.age", F.lit(10))).cast("bigint").alias("age_from")
    )
    passes = [["country", "state", "uscity", "age_from"], ["country", "state", "age_from"], ["country", "age_from"], ["country"]]
    return published_groups(people, passes, at_least)


# Reference SQL for DuckDB over the same tables.

def _json_int(path: str, doc: str = "j") -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END"
    )


PROFILE_DECODE_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", ts, value::JSON AS j FROM broker_records
  WHERE topic = 'user_profiles' AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
e AS (
  SELECT "partition", "offset", ts, {_json_int('$.info.page')} AS page,
         unnest(json_extract(j, '$.results[*]')) AS p,
         unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS elem
  FROM m WHERE json_type(j, '$.results') = 'ARRAY')
SELECT "partition", "offset", CAST(elem AS INTEGER) AS elem, page,
       json_extract_string(p, '$.login.uuid') AS uuid, json_extract_string(p, '$.login.username') AS username,
       json_extract_string(p, '$.cell') AS cell, json_extract_string(p, '$.email') AS email,
       json_extract_string(p, '$.name.first') AS first, {_json_int('$.dob.age', 'p')} AS age,
       json_extract_string(p, '$.location.city') AS uscity, json_extract_string(p, '$.location.state') AS state,
       json_extract_string(p, '$.location.country') AS country,
       json_extract_string(p, '$.location.coordinates.latitude') AS latitude,
       json_extract_string(p, '$.location.coordinates.longitude') AS longitude,
       json_extract_string(p, '$.location.timezone.offset') AS tz_offset
FROM e
"""

DECODED_WITH_TS_SQL = PROFILE_DECODE_SQL.replace(
    'SELECT "partition", "offset", CAST(elem AS INTEGER) AS elem, page,',
    'SELECT "partition", "offset", ts, CAST(elem AS INTEGER) AS elem, page,',
)

UNIQUE_PROFILES_SQL = f"""
SELECT uuid, username, cell, email, ts AS first_ts, sightings FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts, "partition", "offset", elem) AS rn,
         count(*) OVER (PARTITION BY uuid) AS sightings
  FROM ({DECODED_WITH_TS_SQL}) WHERE uuid IS NOT NULL) WHERE rn = 1
"""

ANONYMOUS_PROFILES_SQL = f"""
WITH u AS (SELECT country, state, upper(uscity) AS uscity, CAST(floor(age / 10) * 10 AS BIGINT) AS age_from FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ts, "partition", "offset", elem) AS rn
  FROM ({DECODED_WITH_TS_SQL}) WHERE uuid IS NOT NULL) WHERE rn = 1),
a AS (SELECT *, count(*) OVER (PARTITION BY country, state, uscity, age_from) AS n FROM u),
b AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY country, state, age_from) AS n FROM a WHERE n < 5),
c AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY country, age_from) AS n FROM b WHERE n < 5),
d AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY country) AS n FROM c WHERE n < 5)
SELECT DISTINCT 1 AS level, country, state, uscity, age_from, n AS people FROM a WHERE n >= 5
UNION ALL SELECT DISTINCT 2, country, state, NULL, age_from, n FROM b WHERE n >= 5
UNION ALL SELECT DISTINCT 3, country, NULL, NULL, age_from, n FROM c WHERE n >= 5
UNION ALL SELECT DISTINCT 4, country, NULL, NULL, NULL, n FROM d WHERE n >= 5
"""

MASKED_PROFILES_SQL = f"""
SELECT "partition", "offset", elem, username,
       CASE WHEN cell IS NOT NULL THEN repeat('*', least(length(cell), 4)) || substr(cell, 5) END AS cell,
       CASE WHEN email IS NOT NULL THEN repeat('*', least(length(email), 5)) || substr(email, 6) END AS email
FROM ({PROFILE_DECODE_SQL})
"""

_WEBLOG_ROWS_SQL = """
SELECT t[1] AS username, t[2] AS ip, t[3] AS dt, t[4] AS day, t[5] AS month, t[6] AS time1, t[7] AS yr,
       t[8] AS hr, t[9] AS mt, t[10] AS sec, t[12] AS verb, t[13] AS page, t[17] AS statuscd
FROM (SELECT string_split(rtrim(value, ','), ',') AS t FROM weblog_lines) WHERE len(t) >= 17
"""

_ENRICH_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in [
        "yr", "month", "day", "hr", "mt", "sec", "custid", "page", "cell", "first", "age", "email",
        "coordinates", "uscity", "country", "state", "username", "countrycd", "ip", "dt", "fulldt",
        "verb", "weblog_page", "statuscd", "category", '"desc"', "custtype",
    ]
)

ENRICH_PROFILES_SQL = f"""
WITH p AS ({PROFILE_DECODE_SQL}),
w AS ({_WEBLOG_ROWS_SQL}),
j AS (
  SELECT p.username || w.day || w.month || w.yr || w.hr || w.mt || w.sec AS custid,
         p.page, p.cell, p.first, p.age, p.email, p.latitude || p.longitude AS coordinates, p.uscity,
         p.country, p.state, p.username, c.country AS countrycd, w.ip, w.dt,
         w.yr || '-' || w.time1 || '-' || w.day AS fulldt, w.verb, w.page AS weblog_page, w.statuscd,
         h.category, h."desc",
         CASE WHEN w.dt IS NULL THEN 'new customer' ELSE 'existing customer' END AS custtype,
         w.yr, w.month, w.day, w.hr, w.mt, w.sec
  FROM p LEFT JOIN city_country c ON upper(p.uscity) = upper(c.city)
  LEFT JOIN w ON w.username = substr(regexp_replace(p.cell, '[()\\-]', '', 'g'), 1, 5)
  LEFT JOIN http_status h ON TRY_CAST(w.statuscd AS BIGINT) = h.cd)
SELECT custid, CAST(row_number() OVER (PARTITION BY username ORDER BY {_ENRICH_ORDER}) AS INTEGER) AS version,
       page, cell, first, age, email, coordinates, uscity, country, state, username, countrycd, ip, dt, fulldt,
       verb, weblog_page, statuscd, category, "desc", custtype
FROM j
"""

_INDEX_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in [
        "version", "custid", "page", "cell", "first", "age", "email", "coordinates", "uscity", "country",
        "state", "username", "countrycd", "ip", "dt", "fulldt", "verb", "weblog_page", "statuscd",
        "category", '"desc"', "custtype",
    ]
)

PROFILE_INDEX_DOCS_SQL = f"""
SELECT doc_id, custid, version, page, cell, first, age, email, coordinates, uscity, country, state, username,
       countrycd, ip, dt, fulldt, verb, weblog_page, statuscd, category, "desc", custtype
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY {_INDEX_ORDER}) AS rn
      FROM (SELECT coalesce(custid, username) AS doc_id, * FROM ({ENRICH_PROFILES_SQL}))
      WHERE doc_id IS NOT NULL)
WHERE rn = 1
"""

MASKED_PROFILE_INDEX_SQL = f"""
SELECT * REPLACE (repeat('*', least(length(cell), 4)) || substr(cell, 5) AS cell,
                  repeat('*', least(length(email), 5)) || substr(email, 6) AS email)
FROM ({PROFILE_INDEX_DOCS_SQL})
"""


def _attribute_entry(name: str, path: str) -> str:
    """The value that the latest message about an attribute leaves; null when it was removed."""
    steps = path.split(".")
    nulls = " OR ".join(f"json_type(p, '$.{'.'.join(steps[:n])}') = 'NULL'" for n in range(1, len(steps) + 1))
    text = f"json_type(p, '$.{path}') = 'VARCHAR'"
    value = f"CASE WHEN {text} THEN json_extract_string(p, '$.{path}') END"
    return f"{{'k': '{name}', 'v': arg_max_null({value}, sent_at) FILTER (WHERE {text} OR {nulls})}}"


PROFILE_ATTRIBUTE_STORE_SQL = f"""
WITH m AS (
  SELECT "partition", "offset", ts, value::JSON AS j FROM broker_records
  WHERE topic = 'user_profiles' AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
e AS (
  SELECT "partition", "offset", ts, unnest(json_extract(j, '$.results[*]')) AS p,
         unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS elem
  FROM m WHERE json_type(j, '$.results') = 'ARRAY'),
a AS (SELECT p, {{'a': ts, 'b': "partition", 'c': "offset", 'd': elem}} AS sent_at FROM e WHERE json_type(p, '$.login.uuid') = 'VARCHAR')
SELECT json_extract_string(p, '$.login.uuid') AS uuid,
       map_from_entries(list_filter([{', '.join(_attribute_entry(*item) for item in PROFILE_ATTRIBUTES.items())}], lambda x: x.v IS NOT NULL)) AS attributes,
       count(*) AS updates
FROM a GROUP BY 1
"""

PROFILE_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE d AS (SELECT uuid, cell, email FROM ({PROFILE_DECODE_SQL}) WHERE uuid IS NOT NULL),
links AS (
  SELECT uuid, 'c:' || regexp_replace(cell, '[()\\- ]', '', 'g') AS v FROM d
  WHERE regexp_replace(cell, '[()\\- ]', '', 'g') <> ''
  UNION SELECT uuid, 'm:' || lower(email) FROM d WHERE email IS NOT NULL
  UNION SELECT uuid, 'u:' || uuid FROM d),
edges AS (SELECT DISTINCT a.uuid AS x, b.uuid AS y FROM links a JOIN links b ON a.v = b.v),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x)
SELECT x AS uuid, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x
"""
