"""Resolving "not modified" captures of a web archive to the full response that they stand for.

A revisit record holds no page: it says that the page had not changed since an
earlier capture. It is joined to the latest earlier full response of the same
canonical URL, the validators of both are compared, and the response's headers
are brought up to date with those that a revisit may change.

Times are cut into periods, so that a URL fetched very often is spread over
tasks: within a period a window finds the latest response, and across periods
only each one's last response is carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "304 Not Modified" answer that replace those of the stored response (RFC 9110 and 9111).
PERMITTED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]

REQUIRED = ["record_id", "url", "fetched_at", "kind", "headers", "payload_digest"]


def canonical_url(url: str | Column) -> Column:
    """One form for addresses of the same page.

    Scheme, `www.`, default port, fragment, tracking parameters and a final
    slash go; the host is lower-cased. Null stays null.
    """
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    bare = F.regexp_replace(F.regexp_replace(url, r"(?i)^https?://(www\.)?", ""), r"#.*$", "")
    untracked = F.regexp_replace(F.regexp_replace(bare, r"(?i)([?&])(?:(?:utm_\w+|fbclid|gclid)=[^&]*(?:&|$))+", "$1"), r"[?&]$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(untracked, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(untracked, r"^[^/?]*(.*)$", 1), r"/(?=\?|$)", ""))


def _header(headers: Column, name: str) -> Column:
    """The value of the first header of this name, in any letter case; captures may repeat a name."""
    return F.try_element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(1))["value"]


def resolve_revisits(records: DataFrame, period: str = "1 day") -> DataFrame:
    """One row per revisit: record_id, url, fetched_at, refers_to, outcome, headers, payload_digest.

    `records` has the columns `REQUIRED`; `kind` is `response` or `revisit`,
    `headers` a map, and other columns are ignored. Of responses at the same time the one with the largest record_id
    counts; one at the revisit's own time is not earlier.

    Outcomes: `resolved`; `changed` if ETags, modification times or digests that
    both sides have differ, in that order of precedence; `unverified` if they
    share no validator; `missing` without an earlier response or without a URL
    or time. Headers are merged and the digest filled in only if resolved.
    """
    known = records.select(*REQUIRED).withColumn("_page", canonical_url("url")).withColumn("_at", F.unix_micros(F.col("fetched_at").cast("timestamp")))
    placed = known.where(F.col("_page").isNotNull() & F.col("_at").isNotNull())
    placed = placed.withColumn("_period", F.window("fetched_at", period)["start"])  # leaves out rows without a time
    response = F.when(F.col("kind") == "response", F.struct("_at", "record_id", "payload_digest", F.map_entries("headers").alias("headers")))
    within = Window.partitionBy("_page", "_period").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("_in_period", F.max(response).over(within)).where("kind = 'revisit'")
    across = Window.partitionBy("_page").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_page", "_period").agg(F.max(response).alias("_last")).select("_page", "_period", F.max("_last").over(across).alias("_carried"))
    joined = found.join(carried, ["_page", "_period"], "left").withColumn("_response", F.coalesce("_in_period", "_carried"))
    unplaced = known.where("kind = 'revisit'").where(F.col("_page").isNull() | F.col("_at").isNull())
    return _judged(joined.unionByName(unplaced, allowMissingColumns=True))


def _judged(revisits: DataFrame) -> DataFrame:
    stored = F.map_from_entries("_response.headers")
    own = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    pairs = [(_header(own, name), _header(stored, name)) for name in ("etag", "last-modified")]
    pairs.append((F.col("payload_digest"), F.col("_response.payload_digest")))
    verdict = F.coalesce(*(a == b for a, b in pairs))
    outcome = F.when(F.col("_response").isNull(), "missing").when(verdict, "resolved").when(~verdict, "changed").otherwise("unverified")
    judged = revisits.withColumn("outcome", outcome)
    permitted = F.map_filter(own, lambda k, v: F.lower(k).isin(PERMITTED_HEADERS))
    replaced = F.transform(F.map_keys(permitted), F.lower)
    merged = F.map_concat(F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")), lambda k, v: ~F.array_contains(replaced, F.lower(k))), permitted)
    resolved = F.col("outcome") == "resolved"
    return judged.select(
        "record_id", "url", "fetched_at", F.col("_response.record_id").alias("refers_to"), "outcome",
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("_response.payload_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )


def with_payload(resolved: DataFrame, records: DataFrame, payload: str) -> DataFrame:
    """Add the column `payload` of the response that each resolved revisit refers to; null for the others."""
    stored = records.where("kind = 'response'").select(F.col("record_id").alias("_stored"), F.col(payload).alias("_payload"))
    refers = (F.col("refers_to") == F.col("_stored")) & (F.col("outcome") == "resolved")
    return resolved.join(stored, refers, "left").drop("_stored").withColumnRenamed("_payload", payload)
