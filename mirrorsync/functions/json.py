"""Strict JSON type checks on VARIANT values.

Landed API responses are parsed once with ``try_parse_json``; malformed text
becomes null instead of failing the job.  ``schema_of_variant`` then tells a
string from a number or an object, which plain ``get_json_object`` cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def with_parsed(df: DataFrame, column: str, name: str = "_v") -> DataFrame:
    """``df`` plus ``name``: the text in ``column`` parsed as VARIANT (null if malformed).

    Parsing is the costly step, and every check and field read after it uses
    the parsed value.  Spark pushes a filter below a plain projection by
    inlining the projected expression, which would parse the text again for
    each condition.  A filter on a generator's output stays above the
    generator, so the value comes from a one-element ``explode`` and every
    document is parsed exactly once.  Filters on the other columns still
    reach the scan.
    """
    return df.select("*", F.explode(F.array(F.try_parse_json(column))).alias(name))


def json_kind(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (e.g. 'STRING', 'BIGINT', 'OBJECT<...>'), or null."""
    node = v if path == "$" else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_kind(v, path).startswith("OBJECT"), F.lit(False))


def is_string(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_kind(v, path) == "STRING", F.lit(False))


def is_integer(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_kind(v, path).isin(_INTEGER_KINDS), F.lit(False))


def json_sections(v: Column, path: str) -> Column:
    """MAP<STRING, STRING> of an object's keys to their values as JSON text."""
    entries = F.try_variant_get(v, path, "map<string,variant>")
    return F.transform_values(entries, lambda _k, x: F.to_json(x))
