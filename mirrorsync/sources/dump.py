"""JSON-lines dumps of stored documents.

Each dump line is one stored document: ``_id`` (the title), ``_rev`` (the
store's version token), ``parse`` (the render) and ``aliases``, where an alias
is either a bare title string or a ``[title, fragment]`` pair.  Design
documents (ids starting with ``_design/``) are skipped; lines that are not a
JSON object with a string ``_id`` are rejected as ``malformed``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.aliases import alias, normalize_aliases
from mirrorsync.functions.json import is_string, with_parsed
from mirrorsync.sources.renders import PROMOTED_KEYS

DESIGN_PREFIX = "_design/"


def _parsed(doc_dump: DataFrame) -> DataFrame:
    # A string _id implies that the line is a JSON object.
    return (
        with_parsed(doc_dump, "line")
        .withColumn("_valid", is_string(F.col("_v"), "$._id"))
        .withColumn("_id", F.try_variant_get("_v", "$._id", "string"))
    )


def _decode_alias(x: Column) -> Column:
    kind = F.schema_of_variant(x)
    pair = F.try_variant_get(x, "$", "array<variant>")
    as_pair = alias(
        F.try_variant_get(x, "$[0]", "string"), F.try_variant_get(x, "$[1]", "string")
    )
    as_bare = alias(F.try_variant_get(x, "$", "string"), F.lit(None).cast("string"))
    return (
        F.when(kind == "STRING", as_bare)
        .when(kind.startswith("ARRAY") & (F.size(pair) == 2), as_pair)
    )


def decode_aliases(v: Column) -> Column:
    """Mixed string / pair alias list of a document as a normalised alias array."""
    items = F.try_variant_get(v, "$.aliases", "array<variant>")
    return normalize_aliases(F.transform(items, _decode_alias))


def import_dump(doc_dump: DataFrame, with_line: bool = False) -> DataFrame:
    """Typed versions: site, title, version_id, revid, html, aliases (and the line when asked for).

    Repeated lines give repeated rows.  ``html`` is null when the document has
    no ``parse``.
    """
    p = _parsed(doc_dump).where(F.col("_valid") & ~F.col("_id").startswith(DESIGN_PREFIX))
    return p.select(
        "site",
        F.col("_id").alias("title"),
        F.try_variant_get("_v", "$._rev", "string").alias("version_id"),
        F.try_variant_get("_v", "$.parse.revid", "bigint").alias("revid"),
        F.try_variant_get("_v", "$.parse.text['*']", "string").alias("html"),
        decode_aliases(F.col("_v")).alias("aliases"),
        *(["line"] if with_line else []),
    )


def _text(value: Column) -> Column:
    """A string as JSON text."""
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)^\[(.*)\]$", 1)


def _object(members: list[Column]) -> Column:
    """A JSON object of ``"key":value`` members; null ones are left out."""
    return F.concat(F.lit("{"), F.array_join(F.array(*members), ","), F.lit("}"))


def _member(key: str, value: Column) -> Column:
    return F.concat(F.lit(f'"{key}":'), value)


def export_dump(articles: DataFrame) -> DataFrame:
    """(site, title, line): each stored article as a dump line that :func:`import_dump` reads.

    Payload entries go back into ``parse`` as the JSON text they were stored as, so no number or
    key order changes; only line breaks between values become spaces.  An entry
    that is not JSON is exported as a string.  A null revid is left out, and so are payload
    entries that the columns replace.
    """
    entries = F.map_entries(F.map_filter("payload", lambda k, v: ~k.isin(PROMOTED_KEYS)))

    def json(v: Column) -> Column:
        return F.when(F.try_parse_json(v).isNotNull(), F.translate(v, "\r\n", "  ")).otherwise(_text(v))

    payload = F.transform(
        entries, lambda e: F.concat(_text(e["key"]), F.lit(":"), F.coalesce(json(e["value"]), F.lit("null")))
    )
    aliases = F.transform(
        normalize_aliases(F.col("aliases")),
        lambda a: F.when(a["fragment"].isNull(), _text(a["title"])).otherwise(
            F.to_json(F.array(a["title"], a["fragment"]))
        ),
    )
    parse = _object(
        [
            _member("title", _text(F.col("title"))),
            _member("revid", F.col("revid").cast("string")),
            _member("text", _object([_member("*", _text(F.col("html")))])),
            F.when(F.size("payload") > 0, F.nullif(F.array_join(payload, ","), F.lit(""))),
        ]
    )
    line = _object(
        [
            _member("_id", _text(F.col("title"))),
            _member("parse", parse),
            _member("aliases", F.concat(F.lit("["), F.array_join(aliases, ","), F.lit("]"))),
        ]
    )
    return articles.select("site", "title", line.alias("line"))


def dump_rejects(doc_dump: DataFrame) -> DataFrame:
    """Lines that cannot be imported, carried unchanged with reason 'malformed'."""
    return _parsed(doc_dump).where(~F.col("_valid")).select(
        "site", "line", F.lit("malformed").alias("reason")
    )
