"""Landed render responses (the wiki's ``parse`` API output).

Each ``render_log`` row holds one raw JSON response.  A usable render is a
JSON object with a ``parse`` object holding a string ``title``, an integer
``revid`` and a string ``text['*']`` (the HTML).  Everything else is routed to
a reject table with a reason: ``malformed`` (not a JSON object, e.g. truncated),
``error`` (an API error object; its code is kept) or ``incomplete``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.json import is_integer, is_object, is_string, with_parsed

# Response keys promoted to columns; the other keys of ``parse`` are carried
# in the payload map as JSON text.
PROMOTED_KEYS = ["title", "revid", "text"]


def _checked(render_log: DataFrame) -> DataFrame:
    # The three leaf checks imply that the response and its parse member are
    # objects, so the whole document's type is never computed.
    return with_parsed(render_log, "response").withColumn(
        "_usable",
        is_string(F.col("_v"), "$.parse.title")
        & is_integer(F.col("_v"), "$.parse.revid")
        & is_string(F.col("_v"), "$.parse.text['*']"),
    )


def render_payload(v: Column) -> Column:
    """Other keys of the parse object, each as JSON text."""
    entries = F.try_variant_get(v, "$.parse", "map<string,variant>")
    kept = F.map_filter(entries, lambda k, _x: ~k.isin(PROMOTED_KEYS))
    return F.transform_values(kept, lambda _k, x: F.to_json(x))


def parse_renders(render_log: DataFrame, with_payload: bool = False) -> DataFrame:
    """Usable renders, one row per render_log row (repeated rows repeat).

    Columns: fetch_id, site, requested_title, fetched_at, title, revid, pageid,
    html (and payload when asked for).
    """
    checked = _checked(render_log).where("_usable")
    cols = [
        "fetch_id",
        "site",
        "requested_title",
        "fetched_at",
        F.variant_get("_v", "$.parse.title", "string").alias("title"),
        F.variant_get("_v", "$.parse.revid", "bigint").alias("revid"),
        F.try_variant_get("_v", "$.parse.pageid", "bigint").alias("pageid"),
        F.variant_get("_v", "$.parse.text['*']", "string").alias("html"),
    ]
    if with_payload:
        cols.append(render_payload(F.col("_v")).alias("payload"))
    return checked.select(*cols)


def render_ingest(render_log: DataFrame) -> DataFrame:
    """Typed render table: fetch_id, site, title, revid, pageid, html."""
    return parse_renders(render_log).select(
        "fetch_id", "site", "title", "revid", "pageid", "html"
    )


def render_rejects(render_log: DataFrame) -> DataFrame:
    """Rows that are not usable renders, with reason and API error code."""
    checked = _checked(render_log).where(~F.col("_usable"))
    is_error = is_object(F.col("_v"), "$.error")
    reason = (
        F.when(~is_object(F.col("_v")), "malformed")
        .when(is_error, "error")
        .otherwise("incomplete")
    )
    return checked.select(
        "fetch_id",
        "site",
        reason.alias("reason"),
        F.when(
            ~is_object(F.col("_v")), F.lit(None).cast("string")
        ).when(is_error, F.try_variant_get("_v", "$.error.code", "string")).alias("code"),
    )


def latest_renders(renders: DataFrame) -> DataFrame:
    """One render per (site, title, revid): latest fetched_at, then highest fetch_id.

    ``renders`` is the output of :func:`parse_renders`.  The choice is a
    ``max_by`` aggregation, which Spark pre-aggregates on the map side, so a
    page fetched very often does not gather in one task.
    """
    cols = ["fetched_at", "fetch_id", "html"] + (
        ["payload"] if "payload" in renders.columns else []
    )
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("best")
    out = renders.groupBy("site", "title", "revid").agg(best)
    return out.select("site", "title", "revid", *[F.col("best")[c].alias(c) for c in cols])
