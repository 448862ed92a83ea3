"""Rank of stored articles by the links among them.

An article passes 85% of its rank on to the articles it links to, in equal parts; one that
links to none passes it to all articles of its site.  The rest of a site's rank, 15%, is
dealt evenly.  The ranks of a site add up to 1.

Sharing the rank of articles without links among a whole site only scales the site's other ranks.
So that part is left out of the iteration, and ranks are scaled to a sum of 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorsync.operators.links import article_links
from mirrorsync.operators.redirects import resolve_all
from mirrorsync.session import checkpoint_dir

KEY = ["site", "title"]
PASSED_ON = 0.85
#: Steps computed in one job, and the relative change over them at which ranks are settled.
STEPS, SETTLED = 6, 1e-4


def links_among_articles(
    articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame
) -> DataFrame:
    """(site, title, target): which stored articles link to which others, each pair once.

    A link to a listed redirect counts for its final page, or for nothing if it has none.
    """
    redirects = resolve_all(source_pages, redirect_edges).select(
        "site", F.col("title").alias("target"), "status", F.col("target").alias("final")
    )
    links = article_links(articles).select(*KEY, "target").join(redirects, ["site", "target"], "left")
    led = F.when(F.col("status").isNull(), F.col("target")).otherwise(F.col("final"))
    found = links.select(*KEY, led.alias("target")).where("target != title").distinct()
    return found.join(articles.select("site", F.col("title").alias("target")), ["site", "target"], "left_semi")


def article_rank(
    articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame
) -> DataFrame:
    """(site, title, n_in, rank) for every stored article; ``n_in`` counts the articles linking to it.

    Ranks are iterated until they are within about ``SETTLED`` of the solution.
    """
    checkpoint_dir(articles.sparkSession)
    sizes = articles.groupBy("site").agg((1 / F.count(F.lit(1))).alias("own"))
    # Numbers stand for titles while iterating; the checkpoint keeps them fixed.
    pages = articles.select(*KEY).join(sizes, "site").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    number = pages.select(*KEY, "id")
    links = links_among_articles(articles, source_pages, redirect_edges)
    links = links.join(number.withColumnRenamed("id", "source"), KEY).select("site", F.col("target").alias("title"), "source")
    links = links.join(number, KEY).select("source", "id").checkpoint()
    shares = links.groupBy("source").agg((PASSED_ON / F.count(F.lit(1))).alias("share"))
    edges = links.join(shares, "source").checkpoint()

    own = pages.select("id", F.col("own").alias("rank"))
    ranks, change = own, 1.0
    while change > SETTLED:
        before = ranks
        for _ in range(STEPS):
            passed = edges.join(ranks.withColumnRenamed("id", "source"), "source")
            passed = passed.select("id", (F.col("rank") * F.col("share")).alias("rank"))
            ranks = own.unionByName(passed).groupBy("id").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        both = ranks.join(before.withColumnRenamed("rank", "earlier"), "id")
        change = both.agg(F.max(1 - F.col("earlier") / F.col("rank"))).first()[0] or 0.0

    n_in = links.groupBy("id").agg(F.count(F.lit(1)).alias("n_in"))
    found = pages.join(ranks, "id").join(n_in, "id", "left").select(*KEY, F.coalesce("n_in", F.lit(0)).alias("n_in"), "rank")
    totals = found.groupBy("site").agg(F.sum("rank").alias("total"))
    return found.join(totals, "site").select(*KEY, "n_in", (F.col("rank") / F.col("total")).alias("rank"))
