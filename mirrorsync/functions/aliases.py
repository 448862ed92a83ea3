"""Alias list expressions.

An alias is a redirect title that leads to an article, with the fragment of
its own redirect edge (null for a bare alias).  Stored lists are normalised to
a sorted, distinct, never-null array in which an empty fragment reads as null.
Sorting puts a bare alias directly before the fragment aliases of the same
title, which lets pruning look only at the next element (linear, even for an
article that collects a very large alias list).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALIAS_TYPE = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("fragment", T.StringType())]
)
ALIASES_TYPE = T.ArrayType(ALIAS_TYPE)


def empty_aliases() -> Column:
    return F.array().cast(ALIASES_TYPE)


def alias(title: Column, fragment: Column) -> Column:
    """One alias struct; an empty fragment becomes null."""
    return F.struct(
        title.alias("title"), F.nullif(fragment, F.lit("")).alias("fragment")
    ).cast(ALIAS_TYPE)


def sort_aliases(aliases: Column) -> Column:
    """Sort by title, then fragment with the bare alias (null fragment) first."""
    return F.array_sort(aliases)


def normalize_aliases(aliases: Column) -> Column:
    """Null list -> empty, empty fragment -> null, then distinct and sorted."""
    cleaned = F.transform(
        F.filter(
            F.coalesce(aliases.cast(ALIASES_TYPE), empty_aliases()),
            lambda a: a.isNotNull() & a["title"].isNotNull(),
        ),
        lambda a: alias(a["title"], a["fragment"]),
    )
    return sort_aliases(F.array_distinct(cleaned))


def prune_shadowed(sorted_aliases: Column) -> Column:
    """Drop each bare alias whose title also appears with a fragment.

    The input must be normalised (sorted and distinct): a shadowed bare alias
    is then immediately followed by an alias of the same title.
    """
    return F.filter(
        sorted_aliases,
        lambda a, i: a["fragment"].isNotNull()
        | ~F.coalesce(F.get(sorted_aliases, i + 1)["title"] == a["title"], F.lit(False)),
    )


def has_new_alias(stored: Column, incoming: Column) -> Column:
    """True when ``incoming`` holds an alias that ``stored`` lacks (both normalised)."""
    return F.size(F.array_except(incoming, stored)) > 0


def merge_alias_lists(stored: Column, incoming: Column) -> Column:
    """Merge incoming aliases into a stored list.

    If nothing new comes in the stored list is returned as it is (old bare
    aliases are only cleaned up when the list is written anyway); otherwise the
    union is taken and bare aliases shadowed by a fragment alias are dropped.
    Both inputs must be normalised.
    """
    merged = prune_shadowed(sort_aliases(F.array_union(stored, incoming)))
    return F.when(has_new_alias(stored, incoming), merged).otherwise(stored)
