"""Wiki links inside stored HTML: edge table, red links, inbound counts, export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorsync.functions.text import link_targets, link_title, rewrite_links
from mirrorsync.operators.redirects import final_pages, listed_pages
from mirrorsync.sources.tables import write_by_site


def article_links(articles: DataFrame) -> DataFrame:
    """(site, title, target, n): link targets of each stored article with counts.

    Link extraction is a JVM regex over each document; the counts are a
    grouped aggregation that combines on the map side.
    """
    links = articles.where(F.col("html").isNotNull()).select(
        "site", "title", F.explode(link_targets(F.col("html"))).alias("raw")
    )
    return links.groupBy("site", "title", link_title(F.col("raw")).alias("target")).agg(
        F.count(F.lit(1)).alias("n")
    )


def red_links(articles: DataFrame, source_pages: DataFrame) -> DataFrame:
    """Link targets absent from the listing, with linking articles and occurrences."""
    links = article_links(articles)
    pages = listed_pages(source_pages).select("site", F.col("title").alias("target"))
    missing = links.join(pages, ["site", "target"], "left_anti")
    return missing.groupBy("site", "target").agg(
        F.count_distinct("title").alias("n_sources"),
        F.sum("n").cast("long").alias("n_links"),
    )


def inbound_link_counts(
    articles: DataFrame, source_pages: DataFrame, redirect_edges: DataFrame
) -> DataFrame:
    """Links received per listed page, with links to redirects credited to their target.

    Links to unresolvable redirects and to unlisted titles are dropped.
    """
    links = article_links(articles)
    finals = final_pages(source_pages, redirect_edges).select(
        "site", F.col("title").alias("target"), "final"
    )
    credited = links.join(finals, ["site", "target"], "inner")
    return credited.groupBy("site", F.col("final").alias("title")).agg(
        F.sum("n").cast("long").alias("n_links"),
        F.count_distinct(F.col("title")).alias("n_sources"),
    )


def html_export(articles: DataFrame) -> DataFrame:
    """Browsable HTML of every stored article, wiki links rewritten to bare titles."""
    return articles.select("site", "title", rewrite_links(F.col("html")).alias("html"))


def html_view(
    articles: DataFrame,
    name: str = "html",
    transform: Callable[[Column], Column] = rewrite_links,
    force: bool = False,
) -> DataFrame:
    """Expose the corpus by title through a replaceable per-document transform.

    The view (site, title, html) is registered as a temporary view ``name``.
    An existing view of that name is kept unless ``force`` is set, so a
    custom transform installed earlier is not silently replaced.  Returns the
    view's DataFrame.
    """
    spark = articles.sparkSession
    if spark.catalog.tableExists(name) and not force:
        return spark.table(name)
    view = articles.select("site", "title", transform(F.col("html")).alias("html"))
    view.createOrReplaceTempView(name)
    return view


def write_html(view: DataFrame, path: str) -> None:
    """Write exported HTML keyed by site and title, one folder per site."""
    write_by_site(view, path)
