"""Web-archive records that say "not modified", resolved to the response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Fields that describe the stored body or one connection; a not-modified answer does not replace them.
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
               "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same resource: lower-case scheme and host, no default port or fragment, an empty path as
    ``/``, and the query's parameters in order."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.sort_array(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(head, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _field(headers: str, name: str) -> Column:
    return F.regexp_replace(F.trim(F.col(headers)[name]), "^W/", "")


def resolve_revisits(records: DataFrame, slice_unit: str = "day") -> DataFrame:
    """One row per revisit of ``records``: record_id, url_key, response_id, outcome, headers.

    ``records`` has record_id, url, fetched_at, kind (``response`` or ``revisit``), status, digest and headers (a map). The
    latest earlier full response (status 200) to the same canonical url is taken; at equal times the greater record_id.
    Its validators must agree: the entity tag if both have one, else the modification date, else the digest of the body.
    ``outcome`` is ``resolved``, ``changed`` (a validator differs), ``unproven`` (none to compare) or ``missing`` (no earlier
    response). ``headers`` are those of the response, updated by the revisit's except fields that describe the body.
    Header names are compared in lower case. Nulls in url or fetched_at give ``missing``. Repeated rows come out repeatedly.

    A url with very many records is split by time: each slice is searched alone, and the last response of the slices
    before is carried in.
    """
    given = F.coalesce(F.map_entries("headers"), F.array().cast("array<struct<key:string,value:string>>"))
    named = F.transform(given, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Of names that differ in case only, the first one counts.
    lower = F.map_from_entries(F.filter(named, lambda e, i: F.array_position(named["key"], e["key"]) == i + 1))
    rows = records.select("record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", "kind", "status", "digest", lower.alias("headers"))
    full = (F.col("kind") == "response") & (F.col("status") == 200)
    rows = rows.withColumn("slice", F.date_trunc(slice_unit, "fetched_at")).withColumn(
        "full", F.when(full & F.col("fetched_at").isNotNull(), F.struct("fetched_at", "record_id", "digest", F.map_entries("headers").alias("fields"))))
    rows = rows.where(F.col("full").isNotNull() | (F.col("kind") == "revisit"))

    last = rows.groupBy("url_key", "slice").agg(F.max("full").alias("last"))
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("url_key", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    # At equal times a revisit comes first: only an earlier response counts.
    inside = Window.partitionBy("url_key", "slice").orderBy("fetched_at", F.col("full").isNotNull(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (rows.withColumn("near", F.last("full", ignorenulls=True).over(inside)).where("kind = 'revisit'")
             .join(carried, ["url_key", "slice"], "left").withColumn("match", F.coalesce("near", "carried"))
             .withColumn("stored", F.map_from_entries("match.fields")))
    same = F.coalesce(_field("headers", "etag") == _field("stored", "etag"),
                      F.trim(F.col("headers")["last-modified"]) == F.trim(F.col("stored")["last-modified"]),
                      F.col("digest") == F.col("match.digest"))
    outcome = F.when(F.col("match").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unproven")
    update = F.map_filter("headers", lambda k, v: ~k.isin(*KEPT_FIELDS))
    kept = F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(update), k))
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", F.when(F.col("outcome") == "resolved", F.col("match.record_id")).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", F.map_concat(kept, update)).alias("headers"))
