"""Restore not-modified revisit records of a web crawl from earlier full responses.

A crawler that gets "not modified" stores only headers. An as-of join by canonical URL
finds the latest earlier full response; if the validators agree, the revisit gets its
payload, and its own headers replace the stored ones where HTTP permits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import checkpoint_root

#: Headers that describe the stored payload; a not-modified answer can't change them.
KEPT_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")

#: A scheme ends in ``://``; without that, what comes before a colon is a host with a port.
SCHEME = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?"


def canonical_url(url: Column | str) -> Column:
    """Host and path without scheme, ``www.``, default port and fragment, query arguments in order."""
    url = F.trim(url if isinstance(url, Column) else F.col(url))
    whole = F.regexp_replace(url, "#.*$", "")
    host = F.lower(F.regexp_extract(whole, SCHEME + r"([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    rest = F.regexp_extract(whole, SCHEME + r"[^/?]*(/[^?]*)?", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(whole, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(rest == "", "/").otherwise(rest), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last value stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with the payload and headers it stands for.

    ``records`` has ``record_id``, ``url``, ``date`` (timestamp), ``kind`` (``response`` or
    ``revisit``), ``headers`` (a map) and ``payload``. Other columns and kinds are left out.
    Returns per revisit ``record_id``, ``url``, ``date``, ``outcome``, ``response_id``,
    ``headers`` and ``payload``. The outcome is ``restored``; ``no response`` if no earlier
    response of that URL has a payload, or URL or date is null; or ``validators differ`` if
    an ETag (weak or not) or Last-Modified that the revisit names is not the response's. Only restored
    revisits have a payload. Responses of the same time go by record id, and a repeated
    response counts once.

    URLs are joined day by day, each day starting from the last response before it, so that
    one URL with very many captures is spread over its days. A response that very many
    revisits stand for meets them in several pieces.
    """
    checkpoint_root(records.sparkSession)
    headers = F.coalesce(_lower_keys(F.col("headers")), F.create_map().cast("map<string,string>"))
    slim = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", "date", "kind", headers.alias("headers"),
        canonical_url("url").alias("site"), F.to_date("date").alias("day"),
        ((F.col("kind") == "response") & F.col("payload").isNotNull()).alias("full"),
    ).checkpoint()
    held = F.struct("date", "record_id", "headers")
    last_of_day = slim.where("full and date is not null").groupBy("site", "day").agg(F.max_by(held, F.struct("date", "record_id")).alias("held"))
    days = slim.select("site", "day").distinct().join(last_of_day, ["site", "day"], "left")
    earlier = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("site", "day", F.last("held", ignorenulls=True).over(earlier).alias("carried"))
    before = F.last(F.when(F.col("full"), held), ignorenulls=True)
    # At equal times revisits come first: a response must be earlier to count.
    # Records without URL or date have no earlier response and needn't meet each other.
    alone = F.when(F.col("site").isNull() | F.col("date").isNull(), F.xxhash64("record_id"))
    order = Window.partitionBy("site", "day", alone).orderBy("date", F.col("kind") != "revisit", "record_id")
    found = (
        slim.withColumn("today", F.when(F.col("site").isNotNull() & F.col("date").isNotNull(), before.over(order)))
        .where("kind = 'revisit'")
        .join(carried, ["site", "day"], "left")
        .withColumn("response", F.coalesce("today", "carried"))
    )
    agree = F.lit(True)
    for name in ("etag", "last-modified"):
        # Whether a tag is marked as weak doesn't matter to a not-modified answer.
        own, stored = (F.regexp_replace(held[name], r"^\s*W/", "") for held in (F.col("headers"), F.col("response.headers")))
        agree = agree & (own.isNull() | own.eqNullSafe(stored))
    outcome = F.when(F.col("response").isNull(), "no response").when(agree, "restored").otherwise("validators differ")
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    stored = F.map_filter("response.headers", lambda name, _: ~F.map_contains_key(fresh, name))
    resolved = found.withColumn("outcome", outcome).select(
        "record_id", "url", "date", "outcome",
        F.when(F.col("outcome") == "restored", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "restored", F.map_concat(stored, fresh)).otherwise(F.col("headers")).alias("headers"),
    ).checkpoint()
    responses = records.where("kind = 'response' and payload is not null").select(
        F.col("record_id").alias("response_id"), "payload"
    )
    return _with_payloads(resolved, responses)


def _with_payloads(resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each restored revisit to its payload, dealing popular responses to several tasks."""
    partitions = int(resolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(resolved.count() / partitions, 1)
    # Fewer responses than partitions can have more than one partition's share of revisits.
    popular = F.broadcast(
        resolved.where("response_id is not null")
        .groupBy("response_id")
        .count()
        .where(F.col("count") > share)
        .select("response_id", F.ceil(F.col("count") / share).cast("int").alias("pieces"))
    )
    pieces = F.coalesce("pieces", F.lit(1))
    # Revisits without a response have nothing to meet and go anywhere.
    piece = F.pmod(F.xxhash64("record_id"), F.when(F.col("response_id").isNull(), partitions).otherwise(pieces)).cast("int")
    payloads = (
        responses.join(popular, "response_id", "left")
        .select("response_id", "payload", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
        .dropDuplicates(["response_id", "piece"])
    )
    return (
        resolved.join(popular, "response_id", "left")
        .withColumn("piece", piece)
        .join(payloads, ["response_id", "piece"], "left")
        .select("record_id", "url", "date", "outcome", "response_id", "headers", "payload")
    )
