"""Profile enrichment: country lookup, the customer's web visits, status lookup.

The same transform serves the batch query and every micro-batch of the
profile stream.  Lookup joins are left joins, so a profile without a match
keeps one row; duplicate lookup keys multiply rows, as a SQL join does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.strings import coordinates, full_date, key_prefix, mask_leading, strip_phone, visit_id
from lakeforge.operators.ranking import running_sum
from lakeforge.operators.weblog import status_code

ENRICHED_COLUMNS = [
    "custid", "version", "page", "cell", "first", "age", "email", "coordinates", "uscity",
    "country", "state", "username", "countrycd", "ip", "dt", "fulldt", "verb", "weblog_page",
    "statuscd", "category", "desc", "custtype",
]

# Weblog time parts that order a profile's visits, compared as strings.
VISIT_ORDER = ["yr", "month", "day", "hr", "mt", "sec"]

CUSTOMER_KEY_LENGTH = 5


def enrich_profiles(
    profiles: DataFrame,
    country: DataFrame,
    weblog: DataFrame,
    status: DataFrame,
) -> DataFrame:
    """Join profiles to the three lookups and number each username's visits."""
    return number_visits(join_visits(profiles, country, weblog, status))


def order_log(weblog: DataFrame, status: DataFrame) -> DataFrame:
    """Log rows with their status and their place among the visits of the same name, in the order of ``number_visits``.

    ``_earlier`` visits came before; ``_at_once`` visits have the same time,
    and this one is number ``_nth`` of them, counted from 0. A log partitioned
    by ``username`` is not shuffled again.
    """
    log = weblog.join(status.select("cd", "category", "desc"), status_code() == F.col("cd"), "left").drop("cd")
    others = [F.col("ip"), F.col("dt"), full_date("yr", "time1", "day"), *map(F.col, ["verb", "page", "statuscd", "category", "desc"])]
    name, times = Window.partitionBy("username"), [F.col(c).asc_nulls_first() for c in VISIT_ORDER]
    by_time = name.orderBy(*times)
    placed = log.withColumn("_place", F.row_number().over(name.orderBy(*times, *[c.asc_nulls_first() for c in others])))
    return placed.withColumns({
        "_earlier": F.rank().over(by_time).cast("long") - 1,
        "_at_once": F.count(F.lit(1)).over(by_time.rangeBetween(Window.currentRow, Window.currentRow)),
    }).withColumn("_nth", F.col("_place") - F.col("_earlier") - 1).drop("_place")


def _order_messages(profiles: DataFrame, within: Sequence[str]) -> DataFrame:
    """Profiles with their place among all ``_sent`` of the same username.

    ``_smaller`` ones sort before; ``_equal`` ones are the same in all columns,
    and this one is number ``_index`` of them, counted from 0. ``_one_key``
    tells whether all have the same visitor name.
    """
    columns = ["page", "cell", "first", "age", "email", coordinates("latitude", "longitude"), "uscity", "country", "state", "countrycd"]
    order = Window.partitionBy(*within, "username").orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in columns])
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    key = F.struct("_visit_key")
    return profiles.withColumns({
        "_sent": F.count(F.lit(1)).over(whole),
        "_smaller": F.rank().over(order) - 1,
        "_index": F.row_number().over(order) - F.rank().over(order),
        "_equal": F.count(F.lit(1)).over(order.rangeBetween(Window.currentRow, Window.currentRow)),
        "_one_key": F.min(key).over(whole) == F.max(key).over(whole),
    })


def join_visits(
    profiles: DataFrame,
    country: DataFrame,
    weblog: DataFrame,
    status: DataFrame | None,
    carry: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Profiles with their country, web visits and visit status, not yet numbered.

    Columns named in ``carry`` are kept as well. With ``gather``, rows that are
    equal in them meet in one task, before derived columns are added.

    * country: ``upper(uscity) = upper(city)``; its country becomes ``countrycd``;
    * weblog: the visitor name equals the first five characters of the cell
      with '(', ')' and '-' removed.  Only log rows whose name is at most five
      characters long can match, so the rest are dropped before the shuffle;
    * status: the status text read as an integer equals ``cd``. Without it,
      ``weblog`` comes from ``order_log``, and the rows are ready for
      ``number_ordered_visits``.
    """
    p = profiles.select(
        "page", "cell", "first", "age", "email", "latitude", "longitude", "uscity", "country",
        "state", "username", *carry,
        key_prefix(strip_phone("cell"), CUSTOMER_KEY_LENGTH).alias("_visit_key"),
    )
    c = country.select(F.upper("city").alias("_city_key"), F.col("country").alias("countrycd"))
    # Stripped cell numbers hold none of these characters, so anonymous visitors ("-") can't match.
    w = weblog.where((F.length("username") <= CUSTOMER_KEY_LENGTH) & ~F.col("username").rlike("[-()]")).select(
        F.col("username").alias("_visit_key"), "ip", "dt", "day", "month", "time1", "yr", "hr",
        "mt", "sec", "verb", F.col("page").alias("weblog_page"), "statuscd",
        *([] if status is not None else ["category", "desc", "_earlier", "_at_once", "_nth"]),
    )
    located = p.join(c, F.upper(p["uscity"]) == c["_city_key"], "left")
    places = []
    if status is not None:
        s = status.select("cd", "category", "desc")
        joined = located.join(w, "_visit_key", "left")
        joined = joined.join(s, status_code(joined["statuscd"]) == s["cd"], "left")
    else:
        joined = _order_messages(located, carry).join(w, "_visit_key", "left")
        # Without a visit, a message has one row.
        earlier, at_once, nth = F.coalesce("_earlier", F.lit(0)), F.coalesce("_at_once", F.lit(1)), F.coalesce("_nth", F.lit(0))
        version = F.col("_sent") * earlier + F.col("_smaller") * at_once + F.col("_equal") * nth + F.col("_index") + 1
        places = [
            "_one_key", version.cast("int").alias("version"),
            (F.col("_smaller") + F.col("_index") + 1 == F.col("_sent")).alias("_last_message"),
            (nth + 1 == at_once).alias("_last_visit"),
        ]
    if gather:
        joined = joined.repartition(*carry)
    return joined.select(
        *carry,
        visit_id("username", "day", "month", "yr", "hr", "mt", "sec").alias("custid"),
        "page", "cell", "first", "age", "email",
        coordinates("latitude", "longitude").alias("coordinates"),
        "uscity", "country", "state", "username", "countrycd", "ip", "dt",
        full_date("yr", "time1", "day").alias("fulldt"),
        "verb", "weblog_page", "statuscd", "category", "desc",
        F.when(F.col("dt").isNull(), F.lit("new customer")).otherwise(F.lit("existing customer")).alias("custtype"),
        *[F.col(c).alias(f"_o_{c}") for c in VISIT_ORDER],
        *places,
    )


def number_visits(joined: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows of ``join_visits`` with ``version``: their place among the username's visits.

    With ``within`` (carried columns, for example a batch number) the count
    starts again for each of their values.

    Rows are ordered by the visit time parts (as strings), then by the
    remaining output columns, nulls first.  The input is read twice, so
    callers store it first.
    """
    tie_breakers = [c for c in ENRICHED_COLUMNS if c != "version"]
    # Visits are numbered per username.  The count runs inside (username,
    # visit day) slices and is offset by earlier days, so a username with a
    # very large number of visits is spread over many tasks.  The day parts
    # lead the visit order, so slice order agrees with row order.
    day = F.struct(*[F.col(f"_o_{c}") for c in VISIT_ORDER[:3]])
    within_day = [F.col(f"_o_{c}").asc_nulls_first() for c in VISIT_ORDER[3:]] + [
        F.col(c).asc_nulls_first() for c in tie_breakers
    ]
    numbered = running_sum(
        joined.withColumn("_day", day).withColumn("_one", F.lit(1)),
        [*within, "username"], "_day", within_day, "_one", "version",
    ).withColumn("version", F.col("version").cast("int"))
    return numbered.select(*within, *ENRICHED_COLUMNS)


def number_gathered_visits(joined: DataFrame, within: Sequence[str]) -> DataFrame:
    """The rows of ``number_visits`` for an input gathered by ``within``, read once and not shuffled again.

    All visits of a username within one value of ``within`` are sorted in one
    task, so use it for small groups such as the batches of a stream.
    """
    order = [f"_o_{c}" for c in VISIT_ORDER] + [c for c in ENRICHED_COLUMNS if c != "version"]
    visits = Window.partitionBy(*within, "username").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return joined.withColumn("version", F.row_number().over(visits)).select(*within, *ENRICHED_COLUMNS)


def number_ordered_visits(joined: DataFrame) -> DataFrame:
    """The rows of ``number_visits`` for a join with an ordered log, mostly without sorting or shuffling them.

    Where all messages of a username have the same visitor name, each of them
    meets the same visits, so a row's number follows from the places of its
    message and its visit. Other usernames' visits are sorted.

    ``_last_message`` and ``_last_visit`` are both true wherever the row may be
    the one that ``index_documents`` picks.
    """
    last = ["_last_message", "_last_visit"]
    mixed = number_visits(joined.where(~F.col("_one_key")).drop("version"))
    return joined.where("_one_key").select(*ENRICHED_COLUMNS, *last).unionByName(mixed.withColumns(dict.fromkeys(last, F.lit(True))))


def index_documents(enriched: DataFrame) -> DataFrame:
    """One document per id (``custid``, else ``username``): the highest version wins.

    Among rows sharing the top version, the one that sorts last by the other
    columns (nulls first) wins.  A max over a struct is a partial aggregate.
    """
    others = [c for c in ENRICHED_COLUMNS if c != "version"]
    docs = enriched.withColumn("doc_id", F.coalesce("custid", "username")).where(F.col("doc_id").isNotNull())
    best = docs.groupBy("doc_id").agg(F.max(F.struct("version", *others)).alias("_best"))
    return best.select("doc_id", *[F.col(f"_best.{c}").alias(c) for c in ENRICHED_COLUMNS])


def mask_documents(docs: DataFrame) -> DataFrame:
    """Index documents whose cell numbers and e-mail addresses have their leading characters masked."""
    return docs.withColumns({"cell": mask_leading("cell", 4), "email": mask_leading("email", 5)})
