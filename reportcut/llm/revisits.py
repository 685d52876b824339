"""Web captures that say "not modified", resolved to the response they repeat.

A crawler that gets status 304 stores a revisit without a body. What it saw is the
latest full response before it under the same URL, if that has the validator which the
revisit confirms. The as-of join sorts captures by URL and time over all tasks, so that
one URL with a large share of the captures spreads over many; bodies aren't moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportcut.session import reliable_checkpoint, shuffle_partitions

#: Headers that describe the stored body, which a 304 may not replace.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, and a path."""
    url = F.regexp_replace(F.trim(url), "#.*$", "")
    part = lambda i: F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?]*)(.*)$", i)
    scheme, host = F.lower(part(1)), F.lower(part(2))
    host = F.when(scheme == "http", F.regexp_replace(host, ":(80)?$", "")).otherwise(F.regexp_replace(host, ":(443)?$", ""))
    rest = F.when(part(3).startswith("/"), part(3)).otherwise(F.concat(F.lit("/"), part(3)))
    return F.when(scheme == "", url).otherwise(F.concat(scheme, F.lit("://"), host, rest))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of a repeated name the first stays."""
    named = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))
    first = F.filter(named, lambda e, i: F.array_position(F.transform(named, lambda x: x["key"]), e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def _latest_response(captures: DataFrame) -> DataFrame:
    """Add ``source``: the ``response`` of the last row with one before each row under
    its URL. Rows are in order of URL, time and id."""
    order = ["url", "captured_at", "record_id"]
    spread = captures.repartitionByRange(shuffle_partitions(captures.sparkSession), *order)
    spread = reliable_checkpoint(spread.withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy("_part", "url").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    here = spread.withColumn("_here", F.last("response", ignorenulls=True).over(before))
    # One row per part: the last response in it, which may belong to the next part's URL.
    last = spread.groupBy("_part").agg(
        F.max(F.when(F.col("response").isNotNull(), F.struct(*order, "response"))).alias("_last")
    )
    parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("_part", F.last("_last", ignorenulls=True).over(parts).alias("_carried"))
    earlier = F.when(F.col("_carried.url") == F.col("url"), F.col("_carried.response"))
    return here.join(F.broadcast(carried), "_part").withColumn("source", F.coalesce("_here", earlier)).drop("_part", "_here", "_carried")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit with the response it stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``, ``headers``
    (map) and ``payload_digest``. Status 200 is a full response and 304 a revisit;
    others take no part. ``outcome`` is ``resolved``; ``changed`` if the revisit's
    ``ETag``, or without one its ``Last-Modified``, isn't the response's;
    ``unverified`` if no validator is on both; or ``missing`` without an earlier response,
    URL or time. Only resolved rows have ``refers_to``, ``payload_digest`` and
    ``headers``: those of the response, replaced by the revisit's where they don't
    describe the body. At equal times the smaller ``record_id`` came first.
    A repeated row is one capture.
    """
    headers = _lower_names(F.col("headers"))
    captures = captures.dropDuplicates(["record_id", "url", "captured_at", "status"])
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "status", headers.alias("headers"), "payload_digest"
    )
    validator = lambda name: F.regexp_replace(F.try_element_at("headers", F.lit(name)), "^W/", "")
    keys = rows.select(
        "record_id", "url", "captured_at", "status", validator("etag").alias("etag"), validator("last-modified").alias("modified")
    ).where("url is not null and captured_at is not null")
    keys = keys.withColumn("response", F.when(F.col("status") == 200, F.struct("record_id", "etag", "modified")))
    same = F.coalesce(F.col("etag") == F.col("source.etag"), F.col("modified") == F.col("source.modified"))
    outcome = (
        F.when(F.col("source").isNull(), "missing").when(same.isNull(), "unverified").when(same, "resolved").otherwise("changed")
    )
    found = _latest_response(keys).where("status = 304").select("record_id", F.col("source.record_id").alias("refers_to"), outcome.alias("outcome"))
    revisits = rows.where("status = 304").select("record_id", "url", "captured_at", F.col("headers").alias("_new"))
    responses = rows.where("status = 200").select(F.col("record_id").alias("refers_to"), F.col("headers").alias("_old"), "payload_digest")
    resolved = found.withColumn("refers_to", F.when(F.col("outcome") == "resolved", F.col("refers_to")))
    new = F.map_filter("_new", lambda k, _: ~k.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter("_old", lambda k, _: ~F.map_contains_key(new, k)), new)
    return (
        revisits.join(resolved, "record_id", "left")
        .join(responses, "refers_to", "left")
        .select(
            "record_id", "url", "captured_at", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "refers_to", "payload_digest", merged.alias("headers")
        )
    )
