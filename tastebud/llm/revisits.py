"""Resolving "not modified" revisit records of a web crawl.

A revisit record says that a page had not changed and carries no content. It stands
for the latest earlier full response of the same canonical URL, if the validators
of both agree; its own headers then update those of that response.

The join is an as-of join without one task per URL: the latest response of every
hour is found first, hours are chained by those few rows, and only records of one
URL and hour are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored content; those of a revisit do not replace them.
CONTENT_HEADERS = ("connection", "content-encoding", "content-length", "content-range",
                   "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """One form for addresses of one page.

    Scheme, ``www.``, default ports, fragments and a closing slash do not count, nor
    does the case of the host or the order of query parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case, the last stays."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(
        F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record: the response it stands for and its merged headers.

    ``records`` holds record_id, record_type (``response`` or ``revisit``), url,
    date, status, payload_digest and headers; other columns are ignored. A full
    response has status 200. ``outcome`` is ``resolved``; ``changed`` when the first
    validator that both records carry (payload digest, ETag, Last-Modified) differs;
    ``unverified`` when they share none; or ``no response`` when there is no earlier
    one, or the revisit has no URL or date. Only resolved rows get ``response_id``
    and merged ``headers`` with lower-case names. Of responses with one date the
    largest record_id counts; a response of the revisit's own instant is not
    earlier. Repeated revisit records give repeated rows.
    """
    rows = records.select(
        "record_id", "record_type", canonical_url(F.col("url")).alias("page"), "date",
        F.unix_micros(F.col("date").cast("timestamp")).alias("at"), "status",
        F.struct("record_id", "payload_digest", _lower_keys(F.col("headers")).alias("headers")).alias("own"))
    full = ((F.col("record_type") == "response") & (F.col("status") == 200)
            & F.col("page").isNotNull() & F.col("at").isNotNull())
    rows = (rows.where(full | (F.col("record_type") == "revisit"))
            .withColumns({"hour": F.expr("at div 3600000000"),
                          "rank": F.when(full, F.struct("at", "record_id"))}))
    hour = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("page", "hour").agg(F.max_by("own", "rank").alias("latest"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(F.col("page").alias("__page"), F.col("hour").alias("__hour"),
                            F.last("latest", ignorenulls=True).over(before).alias("carried"))
    found = (rows.withColumn("within", F.max_by("own", "rank").over(hour))
             .where("record_type = 'revisit'")
             .join(carried, (F.col("page") == F.col("__page")) & (F.col("hour") == F.col("__hour")), "left")
             .withColumn("response", F.coalesce("within", "carried")))

    def header(side: str, name: str) -> Column:
        return F.col(f"{side}.headers")[name]

    checks = [(F.col("own.payload_digest"), F.col("response.payload_digest")),
              *((header("own", h), header("response", h)) for h in ("etag", "last-modified"))]
    agree = F.coalesce(*(a == b for a, b in checks))
    outcome = (F.when(F.col("response").isNull(), "no response").when(agree, "resolved")
               .when(~agree, "changed").otherwise("unverified"))
    fresh = F.map_filter("own.headers", lambda k, _: ~k.isin(*CONTENT_HEADERS))
    stale = F.map_filter("response.headers", lambda k, _: ~F.array_contains(F.map_keys(fresh), k))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "page", "date", "outcome",
        F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.map_concat(stale, fresh)).alias("headers"))
