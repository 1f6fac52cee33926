"""Broker message decoding with declared schemas, and the quarantine test.

Messages carry JSON text in ``value``.  A record is decodable when its value
is one JSON object; everything else (null, truncated text, arrays, scalars)
is quarantined.  Decoding uses a declared schema, never one inferred per
batch, so a batch that lacks a field still has the same columns.  A field of
the wrong JSON type decodes to null without losing the rest of the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROKER_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]

BROKER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PROFILE_TOPIC = "user_profiles"
POST_TOPIC = "posts"
TEXT_TOPIC = "text_lines"

_S = T.StringType()
_L = T.LongType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


# The profile fields the pipelines read; other fields in the message are skipped.
PROFILE_SCHEMA = _struct(
    name=_struct(first=_S),
    location=_struct(
        city=_S, state=_S, country=_S,
        coordinates=_struct(latitude=_S, longitude=_S),
        timezone=_struct(offset=_S, description=_S),
    ),
    email=_S,
    login=_struct(uuid=_S, username=_S),
    dob=_struct(age=_L),
    cell=_S,
)

PROFILE_MESSAGE_SCHEMA = _struct(results=T.ArrayType(PROFILE_SCHEMA), info=_struct(page=_L))

POST_SCHEMA = _struct(
    created_at=_S,
    id=_L,
    text=_S,
    user=_struct(screen_name=_S, followers_count=_L),
    place=_struct(name=_S, country_code=_S, full_name=_S),
    entities=_struct(
        hashtags=T.ArrayType(_struct(text=_S)),
        urls=T.ArrayType(_struct(url=_S)),
    ),
    favorite_count=_L,
)

PROFILE_COLUMNS = [
    "partition", "offset", "elem", "page", "uuid", "username", "cell", "email", "first", "age",
    "uscity", "state", "country", "latitude", "longitude", "tz_offset",
]

POST_COLUMNS = [
    "partition", "offset", "ts", "id", "created_at", "text", "screen_name", "followers_count",
    "favorite_count", "place_name", "place_country_code", "place_full_name", "hashtags", "urls",
]


def is_json_object(value: Column | str = "value") -> Column:
    """True when the text is exactly one valid JSON object; false for null or anything else.

    The JSON functions stop reading after the first object, so the text is
    also read as a list's only element and as an object's only member: text
    or brackets after the object break one of the two. They also take single
    quotes for double ones; only texts that hold any are read strictly.
    """
    c = F.col(value) if isinstance(value, str) else value
    strict = F.from_json(c, "_text string, _corrupt string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"})
    checks = (
        F.json_object_keys(c).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
        & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))) == 1)
        & F.when(c.contains("'"), strict["_corrupt"].isNull()).otherwise(True)
    )
    return F.coalesce(checks, F.lit(False))


def quarantine(records: DataFrame, topics=(PROFILE_TOPIC, POST_TOPIC)) -> DataFrame:
    """Records of JSON topics whose value cannot be decoded, copied unchanged."""
    return records.where(F.col("topic").isin(*topics) & ~is_json_object()).select(
        "topic", "partition", "offset", "value"
    )


def decode_profiles(records: DataFrame) -> DataFrame:
    """One row per element of ``results`` of each decodable profile message.

    ``elem`` is the zero-based position; null, missing or empty ``results``
    give no rows, and repeated records give repeated rows.
    """
    msgs = records.where((F.col("topic") == PROFILE_TOPIC) & is_json_object()).select(
        "partition", "offset", "ts", F.from_json("value", PROFILE_MESSAGE_SCHEMA).alias("m")
    )
    rows = msgs.select(
        "partition", "offset", "ts", F.col("m.info.page").alias("page"),
        F.posexplode("m.results").alias("elem", "p"),
    )
    return rows.select(
        "partition", "offset", "ts", F.col("elem").cast("int").alias("elem"), "page",
        F.col("p.login.uuid").alias("uuid"),
        F.col("p.login.username").alias("username"),
        F.col("p.cell").alias("cell"),
        F.col("p.email").alias("email"),
        F.col("p.name.first").alias("first"),
        F.col("p.dob.age").alias("age"),
        F.col("p.location.city").alias("uscity"),
        F.col("p.location.state").alias("state"),
        F.col("p.location.country").alias("country"),
        F.col("p.location.coordinates.latitude").alias("latitude"),
        F.col("p.location.coordinates.longitude").alias("longitude"),
        F.col("p.location.timezone.offset").alias("tz_offset"),
    )


# Attributes kept per person, and where a profile holds them.
PROFILE_ATTRIBUTES = {
    "username": "login.username",
    "first": "name.first",
    "cell": "cell",
    "email": "email",
    "uscity": "location.city",
    "state": "location.state",
    "country": "location.country",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
}


def profile_attributes(records: DataFrame) -> DataFrame:
    """One map of attributes per person (``uuid``), after all profile messages in order of time, partition, offset and place.

    Text replaces an attribute, an explicit null (also of an object above it)
    removes it, and a missing field or one of another type leaves it. Only the
    latest message that says anything about an attribute matters, and the
    latest of many is a partial aggregate: a person with very many messages is
    reduced before the shuffle.
    """
    sent = F.try_variant_get(F.try_parse_json("value"), "$.results", "array<variant>")
    messages = records.where((F.col("topic") == PROFILE_TOPIC) & is_json_object())
    people = messages.select("ts", "partition", "offset", F.posexplode(sent).alias("elem", "person"))

    def part(path: str) -> Column:
        return F.try_variant_get("person", f"$.{path}", "variant")

    def text(path: str) -> Column:
        return F.when(F.schema_of_variant(part(path)) == "STRING", F.try_variant_get("person", f"$.{path}", "string"))

    def removed(path: str) -> Column:
        steps = path.split(".")
        above = [F.is_variant_null(part(".".join(steps[:n]))) for n in range(1, len(steps) + 1)]
        return F.coalesce(F.greatest(*above) if len(above) > 1 else above[0], F.lit(False))

    told = people.select(
        text("login.uuid").alias("uuid"),
        F.struct("ts", "partition", "offset", "elem").alias("at"),
        *[F.struct(text(path).alias("value"), removed(path).alias("removed")).alias(name) for name, path in PROFILE_ATTRIBUTES.items()],
    ).where("uuid is not null")
    latest = [
        F.max(F.when(F.col(name)["value"].isNotNull() | F.col(name)["removed"], F.struct("at", F.col(name)["value"].alias("value")))).alias(name)
        for name in PROFILE_ATTRIBUTES
    ]
    entries = F.array(*[F.struct(F.lit(name).alias("key"), F.col(name)["value"].alias("value")) for name in PROFILE_ATTRIBUTES])
    return told.groupBy("uuid").agg(*latest, F.count("*").alias("updates")).select(
        "uuid", F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull())).alias("attributes"), "updates"
    )


# A text field of a post sent as something else than text or null, or a key with escaped letters.
ODD_TEXT = r'"(created_at|text|screen_name|name|country_code|full_name|url)"\s*:\s*[^"n\s]|\\u00[4-7]'


def decode_posts(records: DataFrame) -> DataFrame:
    """One row per decodable post record, flattened to 14 columns.

    A field of the wrong JSON type is null. ``from_json`` alone would give
    numbers as their text and lose a list over one bad element, so the few
    records where that can happen are also read with their sent types.
    """
    posts = records.where((F.col("topic") == POST_TOPIC) & is_json_object()).select(
        "partition", "offset", "ts", "value", F.from_json("value", POST_SCHEMA).alias("p")
    )
    lost_list = (F.col("p.entities.hashtags").isNull() | F.col("p.entities.urls").isNull()) & F.col("value").rlike(r'"(hashtags|urls)"\s*:\s*\[')
    odd = F.col("value").rlike(ODD_TEXT) | lost_list
    posts = posts.select("partition", "offset", "ts", "p", F.when(odd, F.try_parse_json("value")).alias("sent"))

    def is_text(sent: Column, path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(sent, path, "variant")) == "STRING"

    def text(path: str) -> Column:
        wrong = F.col("sent").isNotNull() & ~is_text(F.col("sent"), f"$.{path}")
        return F.when(wrong, F.lit(None)).otherwise(F.col(f"p.{path}"))

    def texts(path: str, field: str) -> Column:
        sent = F.try_variant_get("sent", f"$.{path}", "array<variant>")
        typed = F.transform(sent, lambda e: F.when(is_text(e, f"$.{field}"), F.try_variant_get(e, f"$.{field}", "string")))
        return F.when(F.col("sent").isNotNull(), typed).otherwise(F.transform(f"p.{path}", lambda e: e[field]))

    return posts.select(
        "partition", "offset", "ts",
        F.col("p.id").alias("id"),
        text("created_at").alias("created_at"),
        text("text").alias("text"),
        text("user.screen_name").alias("screen_name"),
        F.col("p.user.followers_count").alias("followers_count"),
        F.col("p.favorite_count").alias("favorite_count"),
        text("place.name").alias("place_name"),
        text("place.country_code").alias("place_country_code"),
        text("place.full_name").alias("place_full_name"),
        texts("entities.hashtags", "text").alias("hashtags"),
        texts("entities.urls", "url").alias("urls"),
    )


def infer_json_schema(values: DataFrame, column: str, scratch: str) -> T.StructType:
    """Infer a schema from JSON text, for one-off exploration only.

    Decoding normally uses a declared schema, so every batch has the same
    columns.  The texts are written to ``scratch`` and read back with the JSON
    reader's inference, which keeps the work in the JVM.
    """
    values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).write.mode(
        "errorifexists"
    ).text(scratch)
    return values.sparkSession.read.json(scratch).schema


def text_records(records: DataFrame) -> DataFrame:
    """Records of the free-text topic."""
    return records.where(F.col("topic") == TEXT_TOPIC).select("partition", "offset", "ts", "value")


# Post creation time as sent, e.g. "Mon Jun 15 18:58:24 +0000 2026" (UTC).
# The leading day name is dropped before parsing: it is implied by the date.
POST_TIME_FORMAT = "MMM dd HH:mm:ss '+0000' yyyy"


def post_day(created_at: Column | str = "created_at") -> Column:
    """UTC calendar day of a post's creation time; null when it does not parse."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    ok = c.rlike(r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ")
    parsed = F.try_to_timestamp(F.substring(c, 5, 2147483647), F.lit(POST_TIME_FORMAT))
    return F.when(ok, F.to_date(parsed))


def latest_per_key(df: DataFrame, key: str, order_cols: list[str], keep: list[str]) -> DataFrame:
    """One row per non-null key: the row greatest by ``order_cols`` (ascending, nulls first).

    Implemented as a max over a struct, a partial aggregate, so a key with
    very many rows is reduced on the map side instead of sorted in one task.
    """
    fields = order_cols + [c for c in keep if c not in order_cols]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in keep if c != key])


def hourly_record_counts(records: DataFrame) -> DataFrame:
    """Records per topic in one-hour tumbling windows of broker time."""
    return records.groupBy("topic", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    ).select("topic", F.col("w.start").alias("window_start"), "records")
