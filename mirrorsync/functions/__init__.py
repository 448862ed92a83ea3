"""Column expressions shared by the operators."""

from mirrorsync.functions.aliases import (
    ALIAS_TYPE,
    ALIASES_TYPE,
    merge_alias_lists,
    normalize_aliases,
    prune_shadowed,
)
from mirrorsync.functions.json import is_integer, is_object, is_string, json_kind
from mirrorsync.functions.text import (
    LINK_PATTERN,
    link_targets,
    rewrite_links,
    strip_white_space,
)
from mirrorsync.functions.timestamps import wiki_cutoff

__all__ = [
    "ALIAS_TYPE",
    "ALIASES_TYPE",
    "LINK_PATTERN",
    "is_integer",
    "is_object",
    "is_string",
    "json_kind",
    "link_targets",
    "merge_alias_lists",
    "normalize_aliases",
    "prune_shadowed",
    "rewrite_links",
    "strip_white_space",
    "wiki_cutoff",
]
