"""Landed site-info responses: section maps, server URLs and the folded record.

A response is usable when it parses as JSON with an object ``query``; each key
of ``query`` except ``userinfo`` is a section, kept as JSON text.  Sections are
compared as parsed JSON (the text is re-serialised from the parsed value, so
key order and spacing do not matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorsync.functions.json import is_object, is_string, with_parsed

DROPPED_SECTIONS = ["userinfo"]


def _parsed(siteinfo_log: DataFrame) -> DataFrame:
    return with_parsed(siteinfo_log, "response").withColumn(
        "_usable", is_object(F.col("_v"), "$.query")
    )


def _sections(v: Column) -> Column:
    entries = F.try_variant_get(v, "$.query", "map<string,variant>")
    kept = F.map_filter(entries, lambda k, _x: ~k.isin(DROPPED_SECTIONS))
    return F.transform_values(kept, lambda _k, x: F.to_json(x))


def read_siteinfo(siteinfo_log: DataFrame) -> DataFrame:
    """fetch_id, site, fetched_at and the section map of each usable response."""
    return (
        _parsed(siteinfo_log)
        .where("_usable")
        .select("fetch_id", "site", "fetched_at", _sections(F.col("_v")).alias("sections"))
    )


def siteinfo_rejects(siteinfo_log: DataFrame) -> DataFrame:
    """Responses that cannot be applied, with a reason."""
    p = _parsed(siteinfo_log).where(~F.col("_usable"))
    reason = F.when(~is_object(F.col("_v")), "malformed").otherwise("no_query")
    return p.select("fetch_id", "site", "fetched_at", reason.alias("reason"))


def normalize_server(server_json: Column) -> Column:
    """Absolute server URL from a ``general`` section given as JSON text.

    A missing or non-string server gives ''.  '//host' becomes 'http://host';
    a value without '://' gets 'http://' in front; others are unchanged.
    """
    v = F.try_parse_json(server_json)
    raw = F.when(is_string(v, "$.server"), F.try_variant_get(v, "$.server", "string"))
    return absolute_url(raw)


def absolute_url(raw: Column) -> Column:
    return (
        F.when(raw.isNull(), F.lit(""))
        .when(raw.startswith("//"), F.concat(F.lit("http:"), raw))
        .when(~raw.contains("://"), F.concat(F.lit("http://"), raw))
        .otherwise(raw)
    )


def normalize_server_urls(siteinfo_log: DataFrame) -> DataFrame:
    """fetch_id, site, server for each response that parses as JSON."""
    v = F.try_parse_json("response")
    raw = F.when(
        is_string(v, "$.query.general.server"),
        F.try_variant_get(v, "$.query.general.server", "string"),
    )
    return siteinfo_log.where(v.isNotNull()).select(
        "fetch_id", "site", absolute_url(raw).alias("server")
    )


def upsert_siteinfo(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Shallow merge per site: incoming sections replace stored ones whole.

    Both inputs have (site, sections); sections missing from ``incoming`` stay.
    """
    joined = stored.alias("s").join(incoming.alias("i"), "site", "full_outer")
    old = F.coalesce(F.col("s.sections"), F.create_map().cast("map<string,string>"))
    new = F.coalesce(F.col("i.sections"), F.create_map().cast("map<string,string>"))
    kept_old = F.map_filter(old, lambda k, _x: ~F.array_contains(F.map_keys(new), k))
    merged = F.map_concat(kept_old, new)
    return joined.select("site", merged.alias("sections")).withColumn(
        "server", normalize_server(F.col("sections")["general"])
    ).select("site", "server", "sections")


def siteinfo_refresh(siteinfo_log: DataFrame) -> DataFrame:
    """One current site-info record per site.

    Applying the responses in fetched_at (then fetch_id) order, each section
    takes the value of the last response that holds it, so the fold is a
    per-(site, section) "latest" aggregation - no per-site sequential loop.
    """
    parsed = read_siteinfo(siteinfo_log)
    exploded = parsed.select(
        "site", "fetched_at", "fetch_id", F.explode("sections").alias("section", "value")
    )
    latest = exploded.groupBy("site", "section").agg(
        F.max_by("value", F.struct("fetched_at", "fetch_id")).alias("value")
    )
    per_site = latest.groupBy("site").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("section", "value")))).alias(
            "sections"
        )
    )
    # Sites whose usable responses all had an empty query still get a record.
    applied = parsed.select("site").distinct()
    out = applied.join(per_site, "site", "left").withColumn(
        "sections",
        F.coalesce("sections", F.create_map().cast("map<string,string>")),
    )
    return out.select(
        "site", normalize_server(F.col("sections")["general"]).alias("server"), "sections"
    )


def merge_siteinfo(siteinfo_log: DataFrame) -> DataFrame:
    """What each site's newest usable response changes in the record that the older ones left.

    One row for each (site, section) of the merged record, with its ``content`` and
    ``change``: 'added' (only in the newest response), 'replaced', 'same' (equal as JSON, whatever
    the order of keys) or 'kept' (only in the record).
    """
    parsed = read_siteinfo(siteinfo_log)
    order = F.struct("fetched_at", "fetch_id")
    newest = parsed.groupBy("site").agg(F.max(order).alias("newest"))
    entries = parsed.select(
        "site", "fetched_at", "fetch_id", F.explode("sections").alias("section", "value")
    ).join(newest, "site")
    is_new = order == F.col("newest")
    held = entries.groupBy("site", "section").agg(
        F.max(F.when(is_new, F.struct(order.alias("at"), "value"))).alias("new"),
        F.max(F.when(~is_new, F.struct(order.alias("at"), "value"))).alias("old"),
    )
    change = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "added")
        .when(F.col("new.value").eqNullSafe(F.col("old.value")), "same")
        .otherwise("replaced")
    )
    content = F.when(F.col("new").isNull(), F.col("old.value")).otherwise(F.col("new.value"))
    return held.select("site", "section", content.alias("content"), change.alias("change"))


def siteinfo_history(siteinfo_log: DataFrame) -> DataFrame:
    """Per site and section: fetches holding it, value changes and last fetch time."""
    parsed = read_siteinfo(siteinfo_log)
    exploded = parsed.select(
        "site", "fetched_at", "fetch_id", F.explode("sections").alias("section", "value")
    )
    w = Window.partitionBy("site", "section").orderBy("fetched_at", "fetch_id")
    prev = F.lag("value").over(w)
    marked = exploded.withColumn(
        "changed", (prev.isNotNull() & (prev != F.col("value"))).cast("long")
    )
    return marked.groupBy("site", "section").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.sum("changed").alias("n_changes"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
