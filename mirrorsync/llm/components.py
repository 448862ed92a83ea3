"""Connected components of a table of links, without gathering a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of a link in ``links`` (columns ``a``, ``b``).

    ``root`` is the smallest node of the component.  Nodes are hooked in turns to the
    smallest node that they or their neighbours see, which makes every component
    a star after a number of turns that grows with the logarithm of its size.
    """
    stars = stored(_downward(links))
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _downward(_to_smallest(both).where("b > a").select("b", "least"))
        stars = stored(_downward(_with_own(_to_smallest(larger))))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    one, other = (F.col(c) for c in links.columns[:2])
    pairs = links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
    return pairs.where("a != b").distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Add ``least``: the smallest of ``a`` and all nodes that it has links to."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def _with_own(links: DataFrame) -> DataFrame:
    return links.select("b", "least").unionByName(links.select(F.col("a").alias("b"), "least"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
