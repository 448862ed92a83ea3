"""String expressions: white space stripping and wiki link handling.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it: every
# Unicode White_Space character (spaces, tabs, no-break spaces, carriage
# returns, line and paragraph separators) plus the four ASCII information
# separators \x1c-\x1f.
_EDGE_WHITE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# An internal wiki link in rendered HTML: href="/wiki/X" with the prefix
# matched case-insensitively and X running to the next double quote.  X may
# not hold a line break (\n, \r, U+2028, U+2029), so a link whose target
# spans lines is left alone.  Single-quoted and absolute links do not match;
# any attribute ending in "href", such as data-href, does.
LINK_PATTERN = r'(?i)href="/wiki/([^"\n\r\x{2028}\x{2029}]*)"'


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_WHITE_SPACE, "")


def link_targets(html: Column) -> Column:
    """Array of raw link targets (the X of each href="/wiki/X") in document order."""
    return F.regexp_extract_all(html, F.lit(LINK_PATTERN), 1)


def link_title(raw_target: Column) -> Column:
    """Page title a raw link target points at: fragment cut, underscores made spaces.

    No percent-decoding is done, so an encoded title stays encoded.
    """
    return F.translate(F.substring_index(raw_target, "#", 1), "_", " ")


def rewrite_links(html: Column) -> Column:
    """Rewrite every href="/wiki/X" to href="X'" with X' = X with underscores as spaces.

    ``regexp_replace`` has no callback, so the document is cut at the links,
    the link targets are rewritten, and the pieces are zipped back together.
    The last piece has no link after it and pairs with a null target.  Null
    HTML stays null.
    """
    pieces = F.split(html, LINK_PATTERN, -1)
    targets = link_targets(html)
    joined = F.array_join(
        F.zip_with(
            pieces,
            targets,
            lambda piece, target: F.concat(
                F.coalesce(piece, F.lit("")),
                F.coalesce(
                    F.concat(F.lit('href="'), F.translate(target, "_", " "), F.lit('"')),
                    F.lit(""),
                ),
            ),
        ),
        "",
    )
    return F.when(html.isNull(), F.lit(None).cast("string")).otherwise(joined)


def replace_links(html: Column, addresses: Column) -> Column:
    """Lead the document's wiki links, in order, to ``addresses``; a null one leaves its link as it is."""
    links = F.zip_with(
        F.regexp_extract_all(html, F.lit(LINK_PATTERN), 0),
        addresses,
        lambda link, address: F.coalesce(F.concat(F.lit('href="'), address, F.lit('"')), link),
    )
    pieces = F.split(html, LINK_PATTERN, -1)  # one more than there are links
    return F.array_join(F.zip_with(pieces, links, lambda p, link: F.concat(p, F.coalesce(link, F.lit("")))), "")
